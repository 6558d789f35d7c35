"""Snapshots of the order feature table against a full build for each date."""

import datetime as dt
import os

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.plans import feature_tables, history
from churnkit.sources import tables


def full_build(shoppers, receipts, returns, date):
    before = F.col("signal_date") < F.lit(date).cast("timestamp_ntz")
    table = feature_tables.build_order_feature_table(shoppers, receipts.where(before), returns.where(before), f"{date} 00:00:00")
    return table.select(F.lit(date).alias("snapshot_date"), "*")


@pytest.mark.parametrize("date", [history.DEFAULT_DATES[i] for i in (0, 3, 6, 9, 11)])
def test_snapshot_equals_full_build(spark, data_root, snapshots, date):
    data_dir = os.path.join(data_root, "sf0.001")
    frames = [read(spark, data_dir) for read in (tables.shoppers, tables.receipt_lines, tables.return_lines)]
    own = snapshots.where(F.col("snapshot_date") == F.lit(date))
    assert_same_rows(own.toPandas(), full_build(*frames, date).toPandas())


@pytest.fixture(scope="module")
def snapshots(spark, data_root):
    return history.order_feature_history(spark, os.path.join(data_root, "sf0.001"))


def test_every_customer_at_every_date(snapshots):
    assert len(history.DEFAULT_DATES) == 12
    sizes = {r.snapshot_date: r["count"] for r in snapshots.groupBy("snapshot_date").count().collect()}
    assert set(sizes) == set(history.DEFAULT_DATES) and len(set(sizes.values())) == 1
    assert snapshots.columns == ["snapshot_date", *schemas.ORDER_TABLE_COLUMNS]


def test_receipts_that_grow_and_returns_that_come_late(spark, scratch_dir):
    """Made-up lines: receipt 7 grows over three quarters, and its return comes before the line it belongs to."""
    day = lambda text: dt.datetime.fromisoformat(text)
    shoppers = spark.createDataFrame([(1, 2), (2, 1)], "customer_id long, churn_label int")
    for field in schemas.TABLE_SCHEMAS["shoppers"].fields:
        if field.name not in shoppers.columns:
            shoppers = shoppers.withColumn(field.name, F.lit(None).cast(field.dataType))
    lines = [
        (1, 10, 4, 1, 2, day("2015-01-05"), 7, 10.0), (1, 11, 4, 1, None, day("2015-04-01"), 7, None),
        (1, 12, 8, 5, 3, day("2015-09-30 23:59:59"), 7, -4.5), (1, 10, 5, 2, 1, day("2015-05-05"), 8, 3.0),
        (1, 10, 5, 2, 1, day("2015-05-05"), None, 100.0), (None, 10, 5, 2, 1, day("2015-05-05"), 9, 1.0),
        (1, 10, 5, 2, 1, day("2016-02-02"), 9, None),
    ]
    returns = [(1, 12, 4, 10, 1, day("2015-02-01"), 7, 5, None, None), (1, 10, 4, 11, 1, day("2015-12-31"), 8, 6, None, None)]
    receipts = spark.createDataFrame(lines, schemas.RECEIPT_LINES)
    returns = spark.createDataFrame(returns, schemas.RETURN_LINES)
    dates = history.quarter_starts(dt.date(2015, 1, 1), dt.date(2016, 4, 1))
    found = history.build_history(spark, shoppers, receipts, returns, dates[::-1], scratch_dir)
    for date in dates:
        own = found.where(F.col("snapshot_date") == F.lit(date))
        assert_same_rows(own.toPandas(), full_build(shoppers, receipts, returns, date).toPandas())


def test_later_lines_change_nothing(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    shoppers, receipts, returns = (read(spark, data_dir) for read in (tables.shoppers, tables.receipt_lines, tables.return_lines))
    dates = [dt.date(2015, 1, 1), dt.date(2015, 7, 1)]
    early = F.col("signal_date") < F.lit(dates[1]).cast("timestamp_ntz")
    whole = history.build_history(spark, shoppers, receipts, returns, dates, os.path.join(scratch_dir, "whole"))
    part = history.build_history(spark, shoppers, receipts.where(early), returns.where(early), dates, os.path.join(scratch_dir, "part"))
    assert_same_rows(whole.toPandas(), part.toPandas())


def test_rows_move_once_by_receipt_and_once_by_customer(spark, scratch_dir, monkeypatch):
    """Made-up lines on many dates, dealt out to many tasks."""
    ids = spark.range(0, 2000)
    lines = ids.select(
        (F.col("id") % 90).alias("customer_id"), (F.col("id") % 7).alias("product_id"), (4 + F.col("id") % 5).alias("division_id"),
        (9 + F.col("id") % 3).alias("source_id"), (F.col("id") % 4).alias("item_qty"), (F.col("id") % 450).alias("receipt_id"),
        F.expr("timestamp_ntz'2015-01-01' + make_dt_interval(id % 500)").alias("signal_date"),
        (F.col("id") / 100).alias("price"), F.col("id"), F.col("id").alias("return_id"), F.lit("refund").alias("return_action"), F.lit("n/a").alias("return_reason"),
    )
    shoppers = spark.range(0, 100).select(
        F.col("id").alias("customer_id"), F.lit(1).alias("churn_label"), F.lit("F").alias("gender"), F.lit("GB").alias("shipping_country"),
        F.lit("2015-01-01").alias("date_created"), F.lit(1980).alias("year_of_birth"), F.lit(2).alias("premier"),
    )
    frames = {"shoppers": shoppers, "receipt_lines": lines, "return_lines": lines.where("id % 3 = 0")}
    frames = [tables.conform(df, schemas.TABLE_SCHEMAS[name]) for name, df in frames.items()]
    plans, write = [], history.storage.write_parquet

    def write_parquet(df, *args, **named):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **named)

    monkeypatch.setattr(history.storage, "write_parquet", write_parquet)
    monkeypatch.setattr(history, "ROWS_A_TASK", 100, raising=False)
    dates = history.quarter_starts(dt.date(2015, 4, 1), dt.date(2016, 7, 1))
    found = history.build_history(spark, *frames, dates, scratch_dir)
    for date in dates[::2]:
        own = found.where(F.col("snapshot_date") == F.lit(date))
        assert_same_rows(own.toPandas(), full_build(*frames, date).toPandas())
    # Lines by receipt, their sums by customer and date, then these and the profiles by customer.
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 4
