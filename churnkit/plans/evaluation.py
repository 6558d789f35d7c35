"""Model jobs: fit on the training side, score, evaluate, compare, describe.

Each job builds the stored training examples of the input folder, splits them
by key hash, optionally balances the training side, fits with Spark ML and
reports through one aggregate over the held-out rows. Fitted models, their
weights or tree shapes, and scores are written under the work folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from churnkit import schemas
from churnkit.operators import metrics, models
from churnkit.plans import training as training_plans
from churnkit.sources import storage

K = schemas.KEY
DEFAULT_SEED = training_plans.DEFAULT_SEED


@dataclass
class Evaluation:
    """A fitted model with its held-out report and its description."""

    model: str
    fitted: PipelineModel
    report: DataFrame
    details: DataFrame


def describe(spark: SparkSession, model: str, fitted: PipelineModel) -> DataFrame:
    """Weights and intercept of a logistic model; depth, nodes and trees of a tree model."""
    if model == "logistic":
        return models.logistic_weights(spark, fitted)
    return spark.createDataFrame([models.tree_shape(model, fitted)], "model string, trees int, depth int, nodes int")


def evaluate_on(
    spark: SparkSession,
    examples: DataFrame,
    model: str,
    balanced: bool = False,
    seed: int = DEFAULT_SEED,
    settings: models.ModelSettings = models.ModelSettings(),
    out_dir: str | None = None,
) -> Evaluation:
    """Split ``examples``, fit ``model`` on the training side and report on held-out rows."""
    train, test = training_plans.training_sides(examples, seed, balanced)
    train = train.cache()
    try:
        return _evaluate_sides(spark, train, test, model, balanced, settings, out_dir)
    finally:
        train.unpersist()


def _evaluate_sides(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    model: str,
    balanced: bool,
    settings: models.ModelSettings = models.ModelSettings(),
    out_dir: str | None = None,
) -> Evaluation:
    """Fit on ``train``, which the caller has cached, and report on ``test``."""
    train_count = train.count()
    fitted = models.fit(model, train, settings)
    scored = models.score(fitted, test)
    report = metrics.evaluation_row(model, balanced, train_count, scored)
    details = describe(spark, model, fitted)
    if out_dir:
        fitted.write().overwrite().save(os.path.join(out_dir, "models", model))
        storage.write_parquet(details, os.path.join(out_dir, "models", f"{model}_details"))
    return Evaluation(model, fitted, report, details)


def evaluate(
    spark: SparkSession,
    data_dir: str,
    model: str,
    balanced: bool = False,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
    as_of: str = schemas.DEFAULT_AS_OF,
) -> Evaluation:
    """Build the examples of ``data_dir`` and evaluate one model on them."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, f"evaluate_{model}")
    examples = training_plans.training_table(spark, data_dir, out_dir, as_of)
    return evaluate_on(spark, examples, model, balanced, seed, out_dir=out_dir)


def evaluate_logistic(spark: SparkSession, data_dir: str, balanced: bool = False) -> DataFrame:
    """Held-out report of the logistic-regression churn model."""
    return evaluate(spark, data_dir, "logistic", balanced).report


def evaluate_tree(spark: SparkSession, data_dir: str, balanced: bool = False) -> DataFrame:
    """Held-out report of the decision-tree churn model."""
    return evaluate(spark, data_dir, "tree", balanced).report


def evaluate_gbt(spark: SparkSession, data_dir: str, balanced: bool = False) -> DataFrame:
    """Held-out report of the gradient-boosted churn model."""
    return evaluate(spark, data_dir, "gbt", balanced).report


def compare_models(
    spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The three models on one shared split, one report row each.

    The three fits are independent, so they are submitted together from three
    threads and their Spark jobs share the cluster.
    """
    examples = training_plans.examples_for(spark, data_dir, "compare_models")
    train, test = training_plans.training_sides(examples, seed, balanced)
    train = train.cache()
    try:
        with ThreadPoolExecutor(max_workers=len(models.MODELS)) as pool:
            runs = [pool.submit(_evaluate_sides, spark, train, test, m, balanced) for m in models.MODELS]
            reports = [run.result().report for run in runs]
    finally:
        train.unpersist()
    return reduce(DataFrame.unionByName, reports)


def _fit_train_side(
    spark: SparkSession, data_dir: str, model: str, balanced: bool, seed: int, job: str
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    examples = training_plans.examples_for(spark, data_dir, job)
    train, test = training_plans.training_sides(examples, seed, balanced)
    return models.fit(model, train), train, test


def train_logistic(
    spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Weights of the 69 features on their original scale, and the intercept."""
    fitted, _, _ = _fit_train_side(spark, data_dir, "logistic", balanced, seed, "train_logistic")
    return models.logistic_weights(spark, fitted)


def train_tree(spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shape of the fitted decision tree."""
    fitted, _, _ = _fit_train_side(spark, data_dir, "tree", balanced, seed, "train_tree")
    return describe(spark, "tree", fitted)


def train_gbt(spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shape of the fitted boosted trees."""
    fitted, _, _ = _fit_train_side(spark, data_dir, "gbt", balanced, seed, "train_gbt")
    return describe(spark, "gbt", fitted)


def tree_summary(spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Depth, node count and number of trees of the tree and boosted models."""
    examples = training_plans.examples_for(spark, data_dir, "tree_summary")
    train, _ = training_plans.training_sides(examples, seed, balanced)
    rows = [models.tree_shape(m, models.fit(m, train)) for m in ("tree", "gbt")]
    return spark.createDataFrame(rows, "model string, trees int, depth int, nodes int")


def score_held_out(
    spark: SparkSession, data_dir: str, model: str = "logistic", balanced: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Held-out rows with churn probability and 0/1 prediction of the chosen model."""
    fitted, _, test = _fit_train_side(spark, data_dir, model, balanced, seed, "score_held_out")
    return models.score(fitted, test)


def churn_lift(spark: SparkSession, data_dir: str, model: str = "logistic", seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out customers in ten groups of falling churn probability, with the churners of each.

    It tells how many churners a campaign reaches that writes to the first groups only.
    """
    return metrics.lift_table(score_held_out(spark, data_dir, model, seed=seed))


def score_customers(
    spark: SparkSession,
    data_dir: str,
    model: str = "logistic",
    balanced: bool = False,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every example and store the scores.

    The model is the one saved by an evaluate run at ``model_path`` (under
    ``<work folder>/models/<model>``), or else fitted here on the training
    side with the same settings and seed, which gives the same model.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "score_customers")
    examples = training_plans.training_table(spark, data_dir, out_dir)
    if model_path:
        fitted = PipelineModel.load(model_path)
    else:
        train, _ = training_plans.training_sides(examples, seed, balanced)
        fitted = models.fit(model, train)
    path = os.path.join(out_dir, f"scores_{model}")
    storage.write_parquet(models.score(fitted, examples), path)
    return spark.read.parquet(path)


def churn_end_to_end(
    spark: SparkSession,
    data_dir: str,
    model: str = "logistic",
    balanced: bool = False,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
    as_of: str = schemas.DEFAULT_AS_OF,
) -> DataFrame:
    """Both feature tables, the examples, one model and its held-out report, in one run."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "churn_end_to_end")
    return evaluate(spark, data_dir, model, balanced, seed, out_dir, as_of).report


def holdout_areas(spark: SparkSession, train: DataFrame, test: DataFrame, balanced: bool = False) -> DataFrame:
    """ROC and precision-recall areas of each model fitted on ``train``, scored on ``test``.

    The three fits are independent and run from three threads. Spark's
    evaluator builds the curves from a distributed sort of the scores.
    """

    def areas(model: str) -> tuple:
        scored = models.score(models.fit(model, train), test).cache()
        try:
            figures = [
                BinaryClassificationEvaluator(
                    rawPredictionCol="churn_probability", labelCol="label", metricName=metric
                ).evaluate(scored)
                for metric in ("areaUnderROC", "areaUnderPR")
            ]
        finally:
            scored.unpersist()
        return (model, bool(balanced), *figures)

    with ThreadPoolExecutor(max_workers=len(models.MODELS)) as pool:
        rows = list(pool.map(areas, models.MODELS))
    return spark.createDataFrame(rows, "model string, balanced boolean, auc_roc double, auc_pr double")


def holdout_auc(spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Area under the ROC and precision-recall curves of each model's held-out churn probability.

    The 0/1 figures of the evaluation report depend on the 0.5 threshold; the
    areas measure how well the probability ranks churners above the others.
    """
    examples = training_plans.examples_for(spark, data_dir, "holdout_auc")
    train, test = training_plans.training_sides(examples, seed, balanced)
    return holdout_areas(spark, train, test, balanced)


def feature_importance(
    spark: SparkSession, data_dir: str, balanced: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Importance of each feature in the fitted decision tree and boosted trees."""
    examples = training_plans.examples_for(spark, data_dir, "feature_importance")
    train, _ = training_plans.training_sides(examples, seed, balanced)
    parts = [models.feature_importances(spark, m, models.fit(m, train)) for m in ("tree", "gbt")]
    return reduce(DataFrame.unionByName, parts)
