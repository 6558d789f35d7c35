"""Loads that change more customers than can be sent to every task. All rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.plans import feature_tables, refresh
from churnkit.sources import tables
from churnkit.streaming import features as streams
from helpers import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark):
    """Shoppers, receipt lines and return lines."""
    shoppers = spark.range(0, 120).select(
        F.col("id").alias("customer_id"), F.lit(1).alias("churn_label"), F.lit("F").alias("gender"),
        F.lit("GB").alias("shipping_country"), F.lit("2015-01-01").alias("date_created"),
        F.lit(1980).alias("year_of_birth"), F.lit(2).alias("premier"),
    )
    receipts = spark.range(0, 3000).select(
        F.when(F.col("id") % 41 > 0, F.col("id") % 100).alias("customer_id"), (F.col("id") % 7).alias("product_id"),
        (4 + F.col("id") % 5).alias("division_id"), (1 + F.col("id") % 5).alias("source_id"),
        (F.col("id") % 4).alias("item_qty"), F.lit("2016-01-01 00:00:00").cast("timestamp_ntz").alias("signal_date"),
        F.when(F.col("id") % 13 > 0, F.col("id") % 600).alias("receipt_id"), (F.col("id") / 100).alias("price"),
    )
    returns = receipts.where("price % 1 < 0.3 and customer_id is not null").select(
        "customer_id", "product_id", "division_id", (9 + F.col("source_id")).alias("source_id"), "item_qty", "signal_date",
        "receipt_id", (F.col("price") * 100).alias("return_id"), F.lit("refund").alias("return_action"), F.lit("n/a").alias("return_reason"),
    )
    named = {"shoppers": shoppers, "receipt_lines": receipts, "return_lines": returns}
    return [tables.conform(df, schemas.TABLE_SCHEMAS[name]).persist() for name, df in named.items()]


@pytest.fixture()
def summed(monkeypatch):
    """Rebuilds sum up at most 100 rows a task; the list gets the rows that they sum up."""
    monkeypatch.setattr(refresh, "MAX_SENT_CUSTOMERS", 0)
    monkeypatch.setattr(refresh, "SUMS_A_TASK", 100, raising=False)
    seen, of_sums = [], refresh.activity.merged_sums

    def merged_sums(sums, by=()):
        seen.append(sums)
        return of_sums(sums, by)

    monkeypatch.setattr(refresh.activity, "merged_sums", merged_sums)
    return seen


def assert_small_tasks(sums):
    """Tasks follow the number of rows, and no row is sorted for a join with the customers."""
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert sums.rdd.getNumPartitions() >= sums.count() / 100


def _stream(spark, inputs, folder):
    shoppers, *lines = inputs
    landing = [os.path.join(folder, name) for name in ("receipt_lines", "return_lines")]
    for df, path in zip(lines, landing):
        df.repartition(2).write.parquet(path)
    arriving = [streams.read_table_stream(spark, path, os.path.basename(path), files_per_batch=1) for path in landing]
    store = os.path.join(folder, "store")
    streams.order_features_stream(spark, shoppers, *arriving, store, os.path.join(folder, "checkpoint"), buckets=2).awaitTermination()
    return refresh.read_order_store(spark, store)


def test_order_stream(spark, inputs, summed, scratch_dir):
    got = _stream(spark, inputs, scratch_dir)
    assert_small_tasks(summed[-1])
    assert_same_rows(got.toPandas(), feature_tables.build_order_feature_table(*inputs).toPandas())


def _halves(inputs):
    """Lines of even and of odd products."""
    return [[df.where(F.col("product_id") % 2 == odd) for df in inputs[1:]] for odd in (0, 1)]


def test_refresh(spark, inputs, summed, scratch_dir):
    first, second = _halves(inputs)
    refresh.create_order_store(spark, scratch_dir, inputs[0], *first, buckets=2)
    refresh.refresh_order_store(spark, scratch_dir, inputs[0], *second, load_id="second")
    assert_small_tasks(summed[-1])
    got = refresh.read_order_store(spark, scratch_dir)
    assert_same_rows(got.toPandas(), feature_tables.build_order_feature_table(*inputs).toPandas())


def test_corrected_load(spark, inputs, summed, scratch_dir):
    first, second = _halves(inputs)
    refresh.create_order_store(spark, scratch_dir, inputs[0], *first, buckets=2)
    refresh.refresh_order_store(spark, scratch_dir, inputs[0], *second, load_id="second")
    corrected = [df.where(F.col("customer_id") < 50) for df in second]
    refresh.refresh_order_store(spark, scratch_dir, inputs[0], *corrected, load_id="second")
    assert_small_tasks(summed[-1])
    lines = [a.union(b) for a, b in zip(first, corrected)]
    got = refresh.read_order_store(spark, scratch_dir)
    assert_same_rows(got.toPandas(), feature_tables.build_order_feature_table(inputs[0], *lines).toPandas())


def test_return_features_of_a_stream(spark, inputs, summed, scratch_dir):
    columns = [schemas.KEY, *schemas.RETURN_COLUMNS]
    got = _stream(spark, inputs, scratch_dir).select(columns)
    assert_small_tasks(summed[-1])
    assert_same_rows(got.toPandas(), feature_tables.build_order_feature_table(*inputs).select(columns).toPandas())


def test_sessions_are_counted_before_customers_are_picked(spark, inputs, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "MAX_SENT_CUSTOMERS", 0)
    counted, build = [], feature_tables.build_session_feature_table

    def build_session_feature_table(shoppers, sessions):
        counted.append(sessions._jdf.queryExecution().optimizedPlan().toString())
        return build(shoppers, sessions)

    monkeypatch.setattr(feature_tables, "build_session_feature_table", build_session_feature_table)
    counters = [(F.col("id") % (n + 2)).alias(c) for n, c in enumerate(schemas.SESSION_COUNTERS)]
    ids = spark.range(0, 900)
    text = [F.lit("x").alias(f.name) for f in schemas.WEB_SESSIONS if f.name not in (schemas.KEY, *schemas.SESSION_COUNTERS)]
    sessions = tables.conform(ids.select((F.col("id") % 130).alias(schemas.KEY), *text, *counters), schemas.WEB_SESSIONS)
    early = F.col(schemas.SESSION_COUNTERS[0]) == 0
    refresh.create_session_store(spark, scratch_dir, inputs[0], sessions.where(early), buckets=2)
    refresh.refresh_session_store(spark, scratch_dir, inputs[0], sessions.where(~early), "second")
    assert "Join" not in counted[-1]
    assert_same_rows(refresh.read_session_store(spark, scratch_dir).toPandas(), build(inputs[0], sessions).toPandas())
