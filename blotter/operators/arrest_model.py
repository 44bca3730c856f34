"""Arrest likelihood: a logistic regression over hashed incident attributes.

Features are the offence category, place category, district, area, hour,
weekday and domestic flag (hashed one-hot, so no vocabulary is gathered on the
driver however long the tail of place names grows) and the year as a number.
The fitted pipeline is saved, and scoring reads the saved model back, so a
later batch is scored by exactly the model that was fitted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.workspace import stored

FIRST_TRAIN_YEAR = 2002
LAST_TRAIN_YEAR = 2014
SCORE_YEARS = (2015, 2016)

CATEGORICAL = ("primary_type", "location_description", "district", "community_area", "hour", "weekday", "domestic",
               "type_place")
HASH_BUCKETS = 1 << 16


def arrest_features(df: DataFrame) -> DataFrame:
    """The model's inputs; every other column of ``df`` is dropped except ``id``, ``year`` and ``arrest``."""
    return df.select(
        "id",
        "year",
        "arrest",
        F.coalesce(F.col("primary_type"), F.lit("")).alias("primary_type"),
        F.coalesce(F.col("location_description"), F.lit("")).alias("location_description"),
        F.col("district").cast("string").alias("district"),
        F.col("community_area").cast("string").alias("community_area"),
        F.coalesce(F.hour("ts").cast("string"), F.lit("")).alias("hour"),
        F.coalesce(F.dayofweek(F.to_date("ts")).cast("string"), F.lit("")).alias("weekday"),
        F.coalesce(F.col("domestic"), F.lit("")).alias("domestic"),
        F.concat_ws("|", F.coalesce(F.col("primary_type"), F.lit("")),
                    F.coalesce(F.col("location_description"), F.lit(""))).alias("type_place"),
        (F.col("year") - F.lit(FIRST_TRAIN_YEAR)).cast("double").alias("year_offset"),
    )


def arrest_pipeline(buckets: int = HASH_BUCKETS, reg: float = 1e-4, max_iter: int = 30) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL, "year_offset"], categoricalCols=list(CATEGORICAL),
        outputCol="features", numFeatures=buckets,
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[hasher, model])


def training_rows(features: DataFrame, first: int = FIRST_TRAIN_YEAR, last: int = LAST_TRAIN_YEAR) -> DataFrame:
    """Feature rows of ``first`` to ``last`` with a known arrest flag, labelled 1.0 / 0.0."""
    rows = features.where(F.col("year").between(first, last) & F.col("arrest").isNotNull())
    return rows.withColumn("label", F.col("arrest").cast("double"))


def fit_arrest_model(features: DataFrame, model_path: str) -> PipelineModel:
    """Fit on the training years of ``features`` and save the model at ``model_path``."""
    model = arrest_pipeline().fit(training_rows(features))
    model.write().save(model_path)
    return model


def score_arrests(model: PipelineModel, features: DataFrame, years=SCORE_YEARS) -> DataFrame:
    """``id, p_arrest`` for each distinct non-NULL id among feature rows of ``years``.

    Copies of one id carry equal inputs, so one copy per id is scored.
    """
    rows = features.where(F.col("year").isin(*years) & F.col("id").isNotNull()).dropDuplicates(["id"])
    scored = model.transform(rows)
    return scored.select("id", vector_to_array("probability")[1].alias("p_arrest"))


def arrest_prediction(clean: DataFrame, model_path: str) -> DataFrame:
    """Fit on 2002 to 2014, save the model, and score 2015 and 2016 with the saved model.

    The feature rows of all years are written once under the session's
    checkpoint folder, so fitting and scoring share one pass over the clean
    table and a lost executor recomputes from the stored rows.
    """
    years = (FIRST_TRAIN_YEAR, max(LAST_TRAIN_YEAR, *SCORE_YEARS))
    features = stored(arrest_features(clean.where(F.col("year").between(*years))), "arrest_features")
    fit_arrest_model(features, model_path)
    return score_arrests(PipelineModel.load(model_path), features)
