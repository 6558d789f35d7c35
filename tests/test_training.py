"""Split, balancing, class counts and label indexing: properties over made-up keys."""

import math

import pytest
from pyspark.sql import functions as F

from churnkit.operators import training


@pytest.fixture(scope="module")
def examples(spark):
    # Made-up keys and labels: about 20% positives.
    df = spark.range(0, 20000).select(
        (F.col("id") * 7 + 5000000000).alias("customer_id"),
        F.when(F.col("id") % 5 == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )
    return df.cache()


def test_split_is_complete_disjoint_and_near_seventy_percent(examples):
    sided = training.split_sides(examples, seed=7)
    counts = {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
    n = examples.count()
    assert counts["train"] + counts["test"] == n
    assert sided.select("customer_id").distinct().count() == n
    assert abs(counts["train"] / n - 0.7) <= 4 * math.sqrt(0.21 / n)


def test_split_ignores_partitioning_and_depends_on_seed(examples):
    a = {r["customer_id"]: r["side"] for r in training.split_sides(examples, seed=7).collect()}
    b = {r["customer_id"]: r["side"] for r in training.split_sides(examples.repartition(13), seed=7).collect()}
    c = {r["customer_id"]: r["side"] for r in training.split_sides(examples, seed=8).collect()}
    assert a == b
    assert a != c


def test_balance_keeps_minority_and_samples_majority(examples):
    train = training.train_rows(examples, seed=3)
    sizes = training.class_sizes(train)
    m, big = sizes[1.0], sizes[0.0]
    kept = training.balance_classes(train, seed=3)
    kept_sizes = training.class_sizes(kept)
    assert kept_sizes[1.0] == m
    assert abs(kept_sizes[0.0] - m) <= 4 * math.sqrt(m)
    again = training.balance_classes(train.repartition(5), seed=3)
    assert sorted(r[0] for r in kept.select("customer_id").collect()) == sorted(
        r[0] for r in again.select("customer_id").collect()
    )
    assert big > m


def test_balance_with_positive_majority_samples_positives(examples):
    flipped = examples.select("customer_id", (F.lit(1.0) - F.col("label")).alias("label"))
    kept = training.class_sizes(training.balance_classes(flipped, seed=1))
    assert kept[0.0] == 4000
    assert abs(kept[1.0] - 4000) <= 4 * math.sqrt(4000)


def test_balance_fails_without_both_classes(examples):
    with pytest.raises(training.MissingClass):
        training.balance_classes(examples.where("label = 0.0"), seed=1)


def test_class_counts(examples):
    rows = {(r["scope"], r["label"]): r["rows"] for r in training.class_counts(examples, seed=7).collect()}
    assert rows[("all", 1.0)] == 4000 and rows[("all", 0.0)] == 16000
    train = training.train_rows(examples, seed=7)
    assert rows[("train", 1.0)] == train.where("label = 1.0").count()


def test_index_labels_by_frequency_then_label(spark, examples):
    rows = {r["label"]: r["label_index"] for r in training.index_labels(examples).collect()}
    assert rows == {0.0: 0.0, 1.0: 1.0}
    tied = spark.createDataFrame([(1, 1.0), (2, 0.0)], "customer_id long, label double")
    assert {r["label"]: r["label_index"] for r in training.index_labels(tied).collect()} == {0.0: 0.0, 1.0: 1.0}
    flipped = examples.select("customer_id", (F.lit(1.0) - F.col("label")).alias("label"))
    assert {r["label"]: r["label_index"] for r in training.index_labels(flipped).collect()} == {1.0: 0.0, 0.0: 1.0}
