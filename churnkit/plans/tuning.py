"""Choice of the logistic model's penalty by cross-validation on the training rows."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import models
from churnkit.operators.training import uniform_draw
from churnkit.plans import scoring
from churnkit.plans import training as training_plans
from churnkit.sources import storage

PENALTIES = (0.001, 0.01, 0.1, 0.5)
FOLDS = 5
FOLD_SALT = "fold"
FITS_AT_ONCE = 4


def area_under_roc(scored: DataFrame) -> float | None:
    """How well the churn probability ranks churners above others; equal ones count half.

    None without rows of both labels. The curve has a point for every distinct
    probability, found by a distributed sort.
    """
    if scored.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", numBins=0)
    return evaluator.evaluate(scored)


def in_folds(examples: DataFrame, folds: int = FOLDS, seed: int = training_plans.DEFAULT_SEED) -> DataFrame:
    """``examples`` with ``fold``, drawn from the customer key."""
    return examples.withColumn("fold", F.floor(uniform_draw(F.col(schemas.KEY), seed, FOLD_SALT) * folds).cast("int"))


def tune_penalty(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    model_path: str,
    penalties: tuple[float, ...] = PENALTIES,
    folds: int = FOLDS,
    seed: int = training_plans.DEFAULT_SEED,
) -> DataFrame:
    """One row per penalty: its areas under ROC over the folds left out, and whether it is chosen.

    The greatest mean area wins, and the larger penalty on ties. The model is then
    fitted again on all of ``train``, saved at ``model_path`` and judged on
    ``test``. Folds that lack a label are not judged; without any other fold, no
    penalty is chosen and no model saved. The fits are independent and a few run at a time.
    """
    train = in_folds(train, folds, seed).cache()
    try:
        labels = train.groupBy("fold").agg(F.countDistinct("label").alias("labels")).collect()
        judged = sorted(r["fold"] for r in labels if r["labels"] == 2) if len(labels) > 1 else []

        def fitted(penalty: float, rows: DataFrame):
            return models.fit("logistic", rows, replace(models.ModelSettings(), logistic_reg_param=penalty))

        def area(task: tuple[float, int]) -> float:
            penalty, fold = task
            model = fitted(penalty, train.where(F.col("fold") != fold))
            return area_under_roc(models.score(model, train.where(F.col("fold") == fold)))

        tasks = [(penalty, fold) for penalty in penalties for fold in judged]
        with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
            areas = dict(zip(tasks, pool.map(area, tasks)))
        own = {p: [areas[p, fold] for fold in judged] for p in penalties}
        means = {p: sum(found) / len(found) for p, found in own.items() if found}
        chosen = max(means, key=lambda p: (means[p], p)) if means else None
        test_area = None
        if chosen is not None:
            model = fitted(chosen, train)
            scoring.save_model(spark, model, model_path)
            test_area = area_under_roc(models.score(model, test))
    finally:
        train.unpersist()
    rows = [
        (p, len(judged), means.get(p), min(own[p], default=None), p == chosen, test_area if p == chosen else None) for p in penalties
    ]
    return spark.createDataFrame(
        rows, "penalty double, folds int, mean_auc double, min_auc double, chosen boolean, test_auc double"
    )


def tune_logistic_penalty(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the penalty on the training side of ``data_dir`` and judge the choice on held-out customers."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "tune_logistic_penalty")
    examples = training_plans.training_table(spark, data_dir, out_dir)
    train, test = training_plans.training_sides(examples)
    return tune_penalty(spark, train, test, os.path.join(out_dir, "models", "logistic"))
