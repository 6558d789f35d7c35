"""Comparison of two loads of the order feature table, to catch broken feeds before training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import customers as cust
from churnkit.operators import drift
from churnkit.plans import feature_tables
from churnkit.sources import storage, tables

FEATURES = schemas.ORDER_TABLE_COLUMNS[2:]
PREVIOUS_LOAD = "2016-01-01 00:00:00"


def store_profile(table: DataFrame, out_dir: str, load: str) -> DataFrame:
    """Store the profile of one load of the order feature table, a row per feature.

    Later loads are compared with the stored profile; the old table is not read again.
    """
    path = os.path.join(out_dir, f"feature_profile_{load}")
    storage.write_parquet(drift.feature_profile(table, FEATURES), path)
    return table.sparkSession.read.parquet(path)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous: str = PREVIOUS_LOAD,
    as_of: str = schemas.DEFAULT_AS_OF,
) -> DataFrame:
    """Missing values, means and quantiles of each order feature, now and as of ``previous``.

    The previous load counts only receipt and return lines dated before it.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "feature_drift")
    shoppers = tables.shoppers(spark, data_dir)
    cust.require_consistent_keys(shoppers)
    lines = [tables.receipt_lines(spark, data_dir), tables.return_lines(spark, data_dir)]
    before = F.col("signal_date") < cust.as_of_timestamp(previous)
    earlier = feature_tables.build_order_feature_table(shoppers, *(df.where(before) for df in lines), previous)
    current = feature_tables.build_order_feature_table(shoppers, *lines, as_of)
    return drift.compare_profiles(store_profile(earlier, out_dir, "previous"), store_profile(current, out_dir, "current"))
