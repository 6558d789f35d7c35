"""Evaluation of 0/1 predictions against 0/1 labels.

Every figure comes from one aggregate over the scored rows -- the four cells
of the confusion matrix -- so a report costs a single pass, and nothing but
four counts ever exists per report. A ratio whose denominator is 0 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit import schemas
from churnkit.operators.ranking import equal_groups, with_rank

K = schemas.KEY


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def prediction_counts(scored: DataFrame) -> DataFrame:
    """Rows per (prediction, label) pair that occurs."""
    return scored.groupBy("prediction", "label").agg(F.count(F.lit(1)).alias("rows"))


def confusion_cells(scored: DataFrame) -> DataFrame:
    """One row: rows, tn, fp, fn, tp with class 1.0 positive."""
    y, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
    )


def report_columns() -> dict[str, Column]:
    """All figures, by name, over a frame holding rows, tn, fp, fn and tp."""
    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    accuracy = _ratio(tn + tp, rows)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    figures = {
        "accuracy": accuracy,
        "test_error": F.lit(1.0) - accuracy,
        "f1_micro": accuracy,
        "precision_1": p1,
        "recall_1": r1,
        "f1_1": _f1(p1, r1),
        "precision_0": p0,
        "recall_0": r0,
        "f1_0": _f1(p0, r0),
    }
    return {name: col.alias(name) for name, col in figures.items()}


def classification_report(scored: DataFrame) -> DataFrame:
    """One row with the confusion cells, accuracy, error, micro F1 and per-class figures."""
    return confusion_cells(scored).select("rows", "tn", "fp", "fn", "tp", *report_columns().values())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Actual classes 0.0 and 1.0 as rows, predicted counts as columns; empty cells 0."""
    cells = confusion_cells(scored)
    return cells.select(
        F.inline(
            F.array(
                F.struct(F.lit(0.0).alias("label"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
                F.struct(F.lit(1.0).alias("label"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")),
            )
        )
    )


def test_error(scored: DataFrame) -> DataFrame:
    """Rows, correct predictions, accuracy and test error."""
    cells = confusion_cells(scored)
    correct = F.col("tn") + F.col("tp")
    accuracy = _ratio(correct, F.col("rows"))
    return cells.select(
        "rows", correct.alias("correct"), accuracy.alias("accuracy"), (F.lit(1.0) - accuracy).alias("test_error")
    )


def _per_class(scored: DataFrame, metric: str) -> DataFrame:
    report = classification_report(scored)
    return report.select(
        F.inline(
            F.array(
                F.struct(F.lit(1.0).alias("class"), F.col(f"{metric}_1").alias(metric)),
                F.struct(F.lit(0.0).alias("class"), F.col(f"{metric}_0").alias(metric)),
            )
        )
    )


def precision_by_class(scored: DataFrame) -> DataFrame:
    """Precision of classes 1.0 and 0.0; 0 for a class never predicted."""
    return _per_class(scored, "precision")


def recall_by_class(scored: DataFrame) -> DataFrame:
    """Recall of classes 1.0 and 0.0; 0 for a class that never occurs."""
    return _per_class(scored, "recall")


def f1_score(scored: DataFrame) -> DataFrame:
    """Micro F1 (equal to accuracy for two classes) and the F1 of each class."""
    report = classification_report(scored)
    return report.select(
        F.inline(
            F.array(
                F.struct(F.lit("micro").alias("scope"), F.col("f1_micro").alias("f1")),
                F.struct(F.lit("1").alias("scope"), F.col("f1_1").alias("f1")),
                F.struct(F.lit("0").alias("scope"), F.col("f1_0").alias("f1")),
            )
        )
    )


EVALUATION_FIGURES = ["accuracy", "test_error", "f1_micro", "precision_1", "recall_1", "precision_0", "recall_0"]


def evaluation_row(model: str, balanced: bool, train_count: int, scored: DataFrame) -> DataFrame:
    """The held-out report of one fitted model, as one row."""
    figures = report_columns()
    return confusion_cells(scored).select(
        F.lit(model).alias("model"),
        F.lit(bool(balanced)).alias("balanced"),
        F.lit(int(train_count)).cast("long").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "tn",
        "fp",
        "fn",
        "tp",
        *[figures[name] for name in EVALUATION_FIGURES],
    )


def prediction_pairs(scored: DataFrame) -> DataFrame:
    """Each example's key with its true and predicted label, by name."""
    return scored.select("customer_id", "label", "prediction")


def preview_rows(scored: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` scored rows with the smallest keys, ascending: the same rows on every run.

    A top-n: Spark keeps ``n`` rows per task and merges them, so no task sorts
    the whole input.
    """
    return prediction_pairs(scored).orderBy("customer_id").limit(n)


def lift_table(scored: DataFrame, n_groups: int = 10) -> DataFrame:
    """Churners in equal-sized groups of falling churn probability, group 1 first.

    Ties are ordered by key. ``lift`` compares a group's churn rate with that of all
    rows, and ``captured_share`` is the share of all churners in this and earlier
    groups; both are NULL without churners. The windows run over the groups.
    """
    ranked = with_rank(scored, F.desc("churn_probability"), F.asc(K))
    group = equal_groups(F.col("rank"), ranked.count(), n_groups)
    groups = ranked.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("label") == 1.0).alias("churners"),
        F.min("churn_probability").alias("min_probability"),
        F.max("churn_probability").alias("max_probability"),
    )
    everything, so_far = Window.partitionBy(), Window.orderBy("group")
    rate = F.col("churners") / F.col("customers")
    all_churners = F.sum("churners").over(everything)
    return groups.select(
        "*",
        rate.alias("churn_rate"),
        F.try_divide(rate, all_churners / F.sum("customers").over(everything)).alias("lift"),
        F.try_divide(F.sum("churners").over(so_far), all_churners).alias("captured_share"),
    )
