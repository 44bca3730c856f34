"""Hotspots, forecast and arrest model: brute-force checks and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.operators import arrest_model, forecast, hotspots
from blotter.operators.cleaning import clean_incidents
from blotter.plans.tables import raw_areas, raw_incidents
from tests.conftest import data_dir


def clean_at(spark, scale, dedupe=False):
    tables = data_dir(scale)
    return clean_incidents(raw_incidents(spark, tables), raw_areas(spark, tables), dedupe=dedupe)


def test_hotspots_assign_every_point_to_nearest_centre(spark):
    clean = clean_at(spark, "sf0.01")
    located = hotspots.located_incidents(clean)
    model = hotspots.fit_hotspots(located, k=6)
    centres = np.array(model.clusterCenters())
    points = hotspots.assign_hotspots(model, located).select("x", "y", "cluster").toPandas()
    xy = points[["x", "y"]].to_numpy()
    nearest = np.argmin(((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == points["cluster"].to_numpy()).mean() > 0.999

    report = hotspots.location_hotspot_clusters(clean, k=6).toPandas()
    assert len(report) == 6 and report["n"].sum() == located.count()
    assert report["centre_latitude"].between(-90, 90).all()


def test_located_incidents_skips_unreadable_coordinates(spark):
    rows = [("1.0", "2.0", "41.0", "-87.0"), (None, None, None, None), ("junk", "2", "x", "y"),
            ("0", "0", "0", "0"), ("NaN", "1", "1", "1")]
    df = spark.createDataFrame(rows, "x_coordinate string, y_coordinate string, latitude string, longitude string")
    assert [(r.x, r.y) for r in hotspots.located_incidents(df).collect()] == [(1.0, 2.0)]


def brute_force_forecast(daily: pd.DataFrame, horizon: int, weight) -> dict:
    """Per district and day: weighted mean of the same weekday's counts, ``weight(weeks ago)``, quiet days as 0."""
    counts = {(r.district, r.incident_date): r.n for r in daily.itertuples()}
    last, first = daily["incident_date"].max(), daily["incident_date"].min()
    weights = [weight(k) for k in range((last - first).days // 7 + 1)]
    out = {}
    for district in daily["district"].unique():
        for ahead in range(1, horizon + 1):
            newest = last + dt.timedelta(days=(ahead - 1) % 7 - 6)
            seen = (w * counts.get((district, newest - dt.timedelta(weeks=k)), 0) for k, w in enumerate(weights))
            out[district, last + dt.timedelta(days=ahead)] = sum(seen) / sum(weights)
    return out


def test_forecast_matches_brute_force_on_rows_built_here(spark):
    # Made-up incidents in two districts; district 2 is quiet on most days.
    base = dt.datetime(2016, 11, 1, 10, 0)
    rows = [(1, base + dt.timedelta(days=d, hours=h)) for d in range(60) for h in range(d % 3 + 1)]
    rows += [(2, base + dt.timedelta(days=d)) for d in range(0, 60, 9)]
    rows += [(1, None)]
    df = spark.createDataFrame(rows, "district int, ts timestamp_ntz")
    got = {(r.district, r.forecast_date): r.n_forecast
           for r in forecast.daily_incident_forecast(df, horizon=10, half_life=3).collect()}
    daily = df.where("ts is not null").groupBy("district", F.to_date("ts").alias("incident_date")).agg(
        F.count(F.lit(1)).alias("n")
    ).toPandas()
    want = brute_force_forecast(daily, 10, lambda k: 0.5 ** (k / 3))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    clean = clean_at(spark, "sf0.1")
    cut = dt.date(2016, 12, 3)
    history = clean.where(F.to_date("ts") <= F.lit(cut))
    got = forecast.daily_incident_forecast(history, horizon=28).toPandas()
    actual = clean.where((F.to_date("ts") > F.lit(cut)) & (F.to_date("ts") <= F.lit(cut + dt.timedelta(days=28))))
    actual = actual.groupBy("district", F.to_date("ts").alias("forecast_date")).count().toPandas()
    merged = got.merge(actual, on=["district", "forecast_date"], how="left").fillna({"count": 0})
    assert len(got) == 28 * history.select("district").distinct().count()
    model_error = (merged["n_forecast"] - merged["count"]).abs().mean()
    long_mean = history.where(F.col("year") >= 2014).groupBy("district", F.to_date("ts")).count().groupBy(
        "district").agg(F.avg("count").alias("flat")).toPandas()
    flat = merged.merge(long_mean, on="district")
    flat_error = (flat["flat"] - flat["count"]).abs().mean()
    assert model_error <= flat_error * 1.05
    daily = history.groupBy("district", F.to_date("ts").alias("incident_date")).agg(F.count(F.lit(1)).alias("n")).dropna().toPandas()
    recent = brute_force_forecast(daily, 28, lambda k: k < 8)
    recent_error = sum(abs(recent[r.district, r.forecast_date] - r.count_) for r in merged.rename(columns={"count": "count_"}).itertuples()) / len(merged)
    assert model_error <= recent_error * 1.01


def test_arrest_model_held_out_auc(spark):
    clean = clean_at(spark, "sf0.01", dedupe=True)
    path = os.path.join(tempfile.mkdtemp(prefix="arrest-model-"), "model")
    scores = arrest_model.arrest_prediction(clean, path)
    assert PipelineModel.load(path) is not None
    out = scores.toPandas()
    ids = clean.where(F.col("year").isin(2015, 2016) & F.col("id").isNotNull()).select("id").distinct().count()
    assert len(out) == ids and out["id"].is_unique
    assert out["p_arrest"].between(0, 1).all()

    truth = clean.where(F.col("year").isin(2015, 2016) & F.col("arrest").isNotNull()).select(
        "id", "arrest").distinct().toPandas()
    j = out.merge(truth, on="id")
    ranks = j["p_arrest"].rank(method="average")
    pos = j["arrest"].astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.72


def test_arrest_model_trains_on_past_years_only(spark):
    clean = clean_at(spark, "sf0.001", dedupe=True)
    train = arrest_model.training_rows(arrest_model.arrest_features(clean))
    years = {r.year for r in train.select("year").distinct().collect()}
    assert years and max(years) <= arrest_model.LAST_TRAIN_YEAR and min(years) >= arrest_model.FIRST_TRAIN_YEAR
    assert train.where(F.col("label").isNull()).count() == 0
