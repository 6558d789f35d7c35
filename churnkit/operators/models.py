"""Churn classifiers on Spark ML: fit, score, evaluate, describe.

Models train on the 0/1 label itself, so a prediction *is* a label and never
a class index that would need mapping back. The probability of churn is the
probability of class 1. The tree learners are seeded and use all rows and
features. On large inputs they sample split candidates by partition, so a fit
repeats exactly only for the same rows in the same partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas

K = schemas.KEY
MODELS = ("logistic", "tree", "gbt")
VECTOR = "feature_vector"
INDEXED = "indexed_features"


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the three churn models."""

    logistic_max_iter: int = 20
    logistic_reg_param: float = 0.5
    # Depth of the tree aggregation of gradients; raise it (3 or 4) when the
    # training set spans thousands of partitions, so the driver merges fewer.
    logistic_aggregation_depth: int = 2
    tree_max_depth: int = 5
    tree_max_bins: int = 32
    gbt_max_iter: int = 10
    gbt_step_size: float = 0.1
    categorical_max_values: int = 2
    seed: int = 42


def with_vectors(examples: DataFrame) -> DataFrame:
    """Add the ML vector column built from the ``features`` array."""
    return examples.withColumn(VECTOR, array_to_vector(F.col("features")))


def feature_indexer(settings: ModelSettings = ModelSettings()) -> VectorIndexer:
    """Treats slots with at most two distinct training values as categorical.

    Values unseen during fitting map to an extra category when scoring.
    """
    return VectorIndexer(
        inputCol=VECTOR,
        outputCol=INDEXED,
        maxCategories=settings.categorical_max_values,
        handleInvalid="keep",
    )


def estimator(model: str, settings: ModelSettings = ModelSettings()) -> Pipeline:
    """The unfitted pipeline of ``model`` ('logistic', 'tree' or 'gbt')."""
    if model == "logistic":
        stages = [
            LogisticRegression(
                featuresCol=VECTOR,
                labelCol="label",
                maxIter=settings.logistic_max_iter,
                regParam=settings.logistic_reg_param,
                elasticNetParam=0.0,
                standardization=True,
                fitIntercept=True,
                threshold=0.5,
                family="binomial",
                aggregationDepth=settings.logistic_aggregation_depth,
            )
        ]
    elif model == "tree":
        stages = [
            DecisionTreeClassifier(
                featuresCol=VECTOR,
                labelCol="label",
                impurity="gini",
                maxDepth=settings.tree_max_depth,
                maxBins=settings.tree_max_bins,
                seed=settings.seed,
            )
        ]
    elif model == "gbt":
        stages = [
            feature_indexer(settings),
            GBTClassifier(
                featuresCol=INDEXED,
                labelCol="label",
                maxIter=settings.gbt_max_iter,
                maxDepth=settings.tree_max_depth,
                maxBins=settings.tree_max_bins,
                stepSize=settings.gbt_step_size,
                lossType="logistic",
                subsamplingRate=1.0,
                featureSubsetStrategy="all",
                seed=settings.seed,
            ),
        ]
    else:
        raise ValueError(f"unknown model {model!r}; choose one of {', '.join(MODELS)}")
    return Pipeline(stages=stages)


def fit(model: str, train: DataFrame, settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit ``model`` on training examples (key, label, features)."""
    return estimator(model, settings).fit(with_vectors(train))


def score(fitted: PipelineModel, examples: DataFrame) -> DataFrame:
    """Key, label, churn probability and 0/1 prediction for every example."""
    scored = fitted.transform(with_vectors(examples))
    probability = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        K,
        "label",
        probability.alias("churn_probability"),
        F.when(probability > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def logistic_weights(spark: SparkSession, fitted: PipelineModel) -> DataFrame:
    """The 69 weights on the original feature scale and the intercept, for label 1."""
    lr = fitted.stages[-1]
    rows = [
        (i, name, float(w)) for i, (name, w) in enumerate(zip(schemas.FEATURE_COLUMNS, lr.coefficients.toArray()))
    ]
    rows.append((len(schemas.FEATURE_COLUMNS), "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def tree_shape(model_name: str, fitted: PipelineModel) -> tuple[str, int, int, int]:
    """``(model, trees, depth, nodes)`` of a fitted tree or boosted-trees model."""
    m = fitted.stages[-1]
    trees = m.trees if hasattr(m, "trees") else [m]
    return (model_name, len(trees), max(t.depth for t in trees), sum(t.numNodes for t in trees))


def category_maps(spark: SparkSession, fitted_indexer) -> DataFrame:
    """Categorical slots of a fitted feature indexer: slot, feature, value, category."""
    rows = [
        (int(slot), schemas.FEATURE_COLUMNS[int(slot)], float(value), int(cat))
        for slot, mapping in sorted(fitted_indexer.categoryMaps.items())
        for value, cat in sorted(mapping.items())
    ]
    return spark.createDataFrame(rows, "slot int, feature string, value double, category int")


def feature_importances(spark: SparkSession, model_name: str, fitted: PipelineModel) -> DataFrame:
    """Normalised importance of each of the 69 features in a fitted tree model."""
    importances = fitted.stages[-1].featureImportances.toArray()
    rows = [
        (model_name, i, name, float(v)) for i, (name, v) in enumerate(zip(schemas.FEATURE_COLUMNS, importances))
    ]
    return spark.createDataFrame(rows, "model string, position int, feature string, importance double")
