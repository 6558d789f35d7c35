"""The order feature table as it stood at past dates.

A model that is to foretell something must learn from features that were known
beforehand. Each snapshot counts only the lines dated before it, so lines that
arrive later never change it.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import customers as cust
from churnkit.operators import history
from churnkit.operators.returns import return_columns
from churnkit.sources import storage, tables

K = schemas.KEY
SNAPSHOTS = "order_feature_history"


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all quarters from ``first`` to ``last``."""
    days = (dt.date(year, month, 1) for year in range(first.year, last.year + 1) for month in (1, 4, 7, 10))
    return [day for day in days if first <= day <= last]


DEFAULT_DATES = quarter_starts(dt.date(2014, 4, 1), dt.date(2017, 1, 1))


# So many lines are summed up in a task, and so many rows of the result made in one, whatever the size of the tables.
ROWS_A_TASK = 500_000


def build_history(
    spark: SparkSession, shoppers: DataFrame, receipt_lines: DataFrame, return_lines: DataFrame, dates: list[dt.date], out_dir: str
) -> DataFrame:
    """The order feature table at midnight of each of ``dates``, with ``snapshot_date`` in front, stored in ``out_dir``.

    Lines are shuffled once, by receipt, and their sums by customer. The rows of all
    dates are made where their customer is, and written from there.
    """
    dates = sorted(set(dates))
    seen = [history.first_seen(lines, dates) for lines in (receipt_lines, return_lines)]
    tasks = math.ceil((receipt_lines.count() + return_lines.count()) / ROWS_A_TASK) or 1
    changes = history.changes_by_date(history.line_sums(*seen, by=(history.SEEN,), tasks=tasks))
    parts = math.ceil(shoppers.count() * len(dates) / ROWS_A_TASK) or 1
    number = F.array_position(F.array(*map(F.lit, dates)), F.col("snapshot_date")).cast("int") - 1
    profiles = cust.dated_profiles(shoppers.repartition(parts, K), dates).withColumn(history.SEEN, number)
    snapshots = history.activity_at_dates(profiles, changes.repartition(parts, K)).select(
        "snapshot_date", K, "churn_label", *schemas.PROFILE_COLUMNS, *schemas.ORDER_COLUMNS, *return_columns()
    )
    path = os.path.join(out_dir, SNAPSHOTS)
    storage.write_parquet(snapshots, path, partition_by=["snapshot_date"])
    return spark.read.schema(snapshots.schema).parquet(path).select(snapshots.columns)


def order_feature_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dates: list[dt.date] | None = None
) -> DataFrame:
    """Store and return the order feature table of ``data_dir`` at each quarter start.

    The table is partitioned by ``snapshot_date``, so one snapshot is read without
    the others. A rerun with the same ``out_dir`` replaces it.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "order_feature_history")
    shoppers = tables.shoppers(spark, data_dir)
    cust.require_consistent_keys(shoppers)
    return build_history(
        spark, shoppers, tables.receipt_lines(spark, data_dir), tables.return_lines(spark, data_dir), dates or DEFAULT_DATES, out_dir
    )
