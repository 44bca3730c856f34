"""Hotspots: k-means clusters of incident map coordinates.

Clustering runs on the projected X/Y coordinates (feet on the city grid), where
straight-line distance is meaningful; latitude and longitude are only averaged
for the report.  Spark ML's k-means initialises with k-means|| and runs
distributed Lloyd iterations, keeping its two-column input persisted between
passes, so the work per pass is one scan and a k-row aggregate.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.workspace import stored

HOTSPOTS = 10
SEED = 42


def located_incidents(df: DataFrame) -> DataFrame:
    """Incidents with readable, non-zero map coordinates, as doubles."""
    coords = df.select(
        F.col("x_coordinate").try_cast("double").alias("x"),
        F.col("y_coordinate").try_cast("double").alias("y"),
        F.col("latitude").try_cast("double").alias("lat"),
        F.col("longitude").try_cast("double").alias("lon"),
    )
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")) & (F.col("x") != 0) & (F.col("y") != 0)
    return coords.where(F.col("x").isNotNull() & F.col("y").isNotNull() & finite)


def fit_hotspots(located: DataFrame, k: int = HOTSPOTS, seed: int = SEED, max_iter: int = 40) -> KMeansModel:
    """Fit ``k`` cluster centres to the X/Y points of ``located``."""
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(located)
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(points)


def assign_hotspots(model: KMeansModel, located: DataFrame) -> DataFrame:
    """``located`` with the ``cluster`` of each point's nearest centre."""
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(located)
    return model.transform(points).drop("features")


def location_hotspot_clusters(df: DataFrame, k: int = HOTSPOTS, seed: int = SEED) -> DataFrame:
    """One row per hotspot: its id, incident count and centre on the grid and the map.

    The centre is the mean of the cluster's points, which is the fitted centre
    once k-means has converged.  Incidents without coordinates are not placed.
    The coordinates are written once under the session's checkpoint folder;
    fitting and assignment both read that copy.
    """
    located = stored(located_incidents(df), "hotspot_points")
    model = fit_hotspots(located, k, seed)
    return assign_hotspots(model, located).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("centre_x"),
        F.avg("y").alias("centre_y"),
        F.avg("lat").alias("centre_latitude"),
        F.avg("lon").alias("centre_longitude"),
    )
