"""Models that outlive the load they were fitted on.

A saved model keeps the names of its features in their order. Scoring looks the
values up by name, so a later load may have its columns in another order, but
not lack one.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import models
from churnkit.sources import storage

K = schemas.KEY
SCORES = "scores"


class MissingFeatures(ValueError):
    """The examples lack features that the model was fitted on."""


def save_model(spark: SparkSession, fitted: PipelineModel, path: str, features: list[str] = schemas.FEATURE_COLUMNS) -> None:
    """Save a fitted model and the order of its features under ``path``, in place of an earlier one."""
    fitted.write().overwrite().save(os.path.join(path, "model"))
    order = spark.createDataFrame(list(enumerate(features)), "position int, feature string")
    storage.write_parquet(order.coalesce(1), os.path.join(path, "features"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """A saved model and the names of its features in their order."""
    order = spark.read.parquet(os.path.join(path, "features")).orderBy("position").collect()
    return PipelineModel.load(os.path.join(path, "model")), [r["feature"] for r in order]


def score_with_saved(
    spark: SparkSession, path: str, examples: DataFrame, features: list[str] = schemas.FEATURE_COLUMNS
) -> DataFrame:
    """Scores of ``examples``, whose ``features`` array holds the values in the given order, by a saved model."""
    fitted, wanted = load_model(spark, path)
    if missing := [name for name in wanted if name not in features]:
        raise MissingFeatures(f"the examples lack {', '.join(missing)}")
    if wanted != features:
        ordered = F.array(*[F.get("features", F.lit(features.index(name))) for name in wanted])
        examples = examples.withColumn("features", ordered)
    return models.score(fitted, examples)


def score_later_load(spark: SparkSession, earlier: DataFrame, later: DataFrame, out_dir: str, model: str = "logistic") -> DataFrame:
    """Fit ``model`` on all ``earlier`` examples, save it, and store scores of the ``later`` ones by the saved model.

    ``earlier_probability`` is the same model's score of the customer's earlier
    example, NULL for new customers.
    """
    path = os.path.join(out_dir, "models", model)
    save_model(spark, models.fit(model, earlier), path)
    before = score_with_saved(spark, path, earlier).select(K, F.col("churn_probability").alias("earlier_probability"))
    scores = os.path.join(out_dir, SCORES)
    storage.write_parquet(score_with_saved(spark, path, later).join(before, K, "left"), scores)
    return spark.read.parquet(scores)
