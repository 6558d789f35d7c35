"""The two stored feature tables and their text exports.

``build_*`` functions return the logical plan. The jobs
(:func:`order_feature_table`, :func:`session_feature_table`) run it once
through :func:`store_table`: write Parquet (replacing an earlier run), export
headed tab-separated text from the *stored* table (so the plan never runs
twice) and return the stored table read back, which cuts the lineage for
whatever comes next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit import schemas
from churnkit.operators import customers as cust
from churnkit.operators.activity import activity_aggregates
from churnkit.operators.returns import return_columns
from churnkit.operators.sessions import session_features
from churnkit.sources import storage, tables

K = schemas.KEY

ORDER_TABLE = "order_features"
SESSION_TABLE = "session_features"


def build_order_feature_table(
    shoppers: DataFrame,
    receipt_lines: DataFrame,
    return_lines: DataFrame,
    as_of: str = schemas.DEFAULT_AS_OF,
    count_returns: bool = False,
) -> DataFrame:
    """The 34-column order feature table: one row per known customer.

    Purchase and return aggregates come out of one aggregation chain over
    both line tables (see :mod:`churnkit.operators.activity`) and are attached
    to the de-duplicated customer profiles with one left join on the key; both
    sides are already hash-partitioned by ``customer_id``, and adaptive
    execution turns the join into a broadcast when the measured aggregate is
    small enough.
    """
    return order_table_of(shoppers, activity_aggregates(receipt_lines, return_lines), as_of, count_returns)


def order_table_of(
    shoppers: DataFrame, activity: DataFrame, as_of: str = schemas.DEFAULT_AS_OF, count_returns: bool = False
) -> DataFrame:
    """The order feature table from the activity columns of each customer."""
    joined = cust.distinct_profiles(shoppers, as_of).join(activity, K, "left")
    return joined.select(
        K,
        "churn_label",
        *schemas.PROFILE_COLUMNS,
        *schemas.ORDER_COLUMNS,
        *return_columns(count_returns),
    )


def build_session_feature_table(shoppers: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """The 38-column session feature table: known customers with at least one session."""
    return session_features(cust.customer_keys(shoppers), web_sessions).select(
        *schemas.SESSION_TABLE_COLUMNS
    )


def table_dir(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def export_dir(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, f"{name}_tsv")


def store_table(spark: SparkSession, df: DataFrame, out_dir: str, name: str, export: bool = True) -> DataFrame:
    """Write ``df`` as Parquet and, unless ``export`` is off, as a key-ordered TSV export.

    Returns the stored table read back.
    """
    path = table_dir(out_dir, name)
    storage.write_parquet(df, path)
    stored = spark.read.parquet(path)
    if export:
        storage.write_tsv(stored.orderBy(F.col(K).asc_nulls_last()), export_dir(out_dir, name))
    return stored


def order_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = schemas.DEFAULT_AS_OF,
    count_returns: bool = False,
    check_keys: bool = True,
    export: bool = True,
) -> DataFrame:
    """Build, check, store and export the order feature table of ``data_dir``.

    Fails before writing anything when the customer master has two different
    rows for one id (skip the check only when the caller has just run it).
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "order_feature_table")
    shoppers = tables.shoppers(spark, data_dir)
    if check_keys:
        cust.require_consistent_keys(shoppers)
    df = build_order_feature_table(
        shoppers,
        tables.receipt_lines(spark, data_dir),
        tables.return_lines(spark, data_dir),
        as_of=as_of,
        count_returns=count_returns,
    )
    return store_table(spark, df, out_dir, ORDER_TABLE, export)


def session_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    check_keys: bool = True,
    export: bool = True,
) -> DataFrame:
    """Build, check, store and export the session feature table of ``data_dir``."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "session_feature_table")
    shoppers = tables.shoppers(spark, data_dir)
    if check_keys:
        cust.require_consistent_keys(shoppers)
    df = build_session_feature_table(shoppers, tables.web_sessions(spark, data_dir))
    return store_table(spark, df, out_dir, SESSION_TABLE, export)


PARTITION_SHIFT = 33


def tsv_field(column: str) -> Column:
    """A column as export text: NULL as empty, integers plain, doubles round-tripping."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_key_order(table: DataFrame) -> DataFrame:
    """``table`` sorted by key, with ``_id`` for the place of each row: its partition and position in it.

    The sorted rows are checkpointed, so the ids stay fixed and several exports share one sort.
    """
    storage.checkpoint_dir(table.sparkSession)
    ordered = table.orderBy(F.col(K).asc_nulls_last())
    return ordered.select(F.monotonically_increasing_id().alias("_id"), "*").checkpoint(eager=True)


def numbered_lines(ordered: DataFrame) -> DataFrame:
    """The headed tab-separated export of rows from :func:`in_key_order` as ``(line_no, line)`` rows.

    Line 1 is the header; data lines follow in ascending key order. Numbers are
    consecutive without a single-partition window: each partition's row count
    is taken (one row per partition, a bounded table that is broadcast), and a
    line's number is its partition's offset plus its position.
    """
    columns = [c for c in ordered.columns if c != "_id"]
    part = F.shiftright(F.col("_id"), PARTITION_SHIFT)
    position = F.col("_id").bitwiseAND(F.lit((1 << PARTITION_SHIFT) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    data = ordered.join(F.broadcast(offsets), part == F.col("_part")).select(
        (F.col("_offset") + position + F.lit(2)).cast("long").alias("line_no"),
        F.concat_ws("\t", *[tsv_field(c) for c in columns]).alias("line"),
    )
    header = ordered.sparkSession.createDataFrame([(1, "\t".join(columns))], "line_no long, line string")
    return header.unionByName(data)


def export_feature_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the order feature table and its TSV export; return the export as numbered lines."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "export_feature_tsv")
    ordered = in_key_order(order_feature_table(spark, data_dir, out_dir, export=False))
    storage.write_tsv(ordered.drop("_id"), export_dir(out_dir, ORDER_TABLE))
    return numbered_lines(ordered)


def read_order_feature_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir(out_dir, ORDER_TABLE)).select(*schemas.ORDER_TABLE_COLUMNS)


def read_session_feature_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir(out_dir, SESSION_TABLE)).select(*schemas.SESSION_TABLE_COLUMNS)
