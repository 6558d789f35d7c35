"""Incremental upkeep of the stored feature tables (upsert by customer id).

A feature store is a folder holding

* what each load brought, partitioned by ``bucket`` (a hash of the customer id)
  and ``load`` (the id of the batch): for orders what each line adds to the sums of
  its customer, receipt and product, for sessions the lines themselves; and
* the feature table, partitioned by the same ``bucket``.

Merging a batch lands it under its own load id and then recomputes the feature
rows of the batch's customers from all that landed for them. Only buckets
that the batch touched are read, and lines of other customers are dropped
before anything is shuffled, unless the batch changes so many customers that they
are better picked once their lines are summed up. All other stored rows of those buckets are kept
as they are, and just those bucket partitions of the feature table are
overwritten (dynamic partition overwrite).

Landing replaces all lines that came under the same load id before, so a
rerun, a retried task or a replayed stream batch changes nothing, and a
corrected batch takes the place of the first one, also for customers that it
no longer holds. Sums per receipt and product add up over loads without loss: a
receipt whose lines arrive in two batches still has one spend, and a return that
arrives before its receipt line matches it once both have landed. So no line is
read again after its own batch. :func:`compact_order_store` puts the sums of many
loads together.

A refresh first writes the customers that it is about to change into the store's
journal, and strikes them out once their features are stored. If a job stops in
between, its customers stay listed, and the next refresh, of the same or any other
load, brings them up to date as well. Without the journal, customers that a
corrected batch no longer holds would keep features of the replaced lines.

More buckets mean smaller rewrites per batch; the bucket count is fixed when
the store is created, and saved with it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.operators import activity
from churnkit.operators import customers as cust
from churnkit.plans import feature_tables
from churnkit.sources import storage

K = schemas.KEY
DEFAULT_BUCKETS = 64
RECEIPTS = "receipt_sums"
RETURNS = "return_sums"
SUMS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in (K, activity.R, activity.P, *activity.SUMS)])
SESSIONS = "web_sessions"
ORDER_FEATURES = "order_features"
SESSION_FEATURES = "session_features"


def bucket_of(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class ClosedLoad(ValueError):
    """The load has been merged with others and can't be replaced by itself any more."""


def _save_layout(spark: SparkSession, store: str, features: str, buckets: int, version: int = 0) -> None:
    layout = spark.createDataFrame([(buckets, version)], "buckets int, version int")
    storage.write_parquet(layout, os.path.join(store, f"{features}_layout"))


def _layout(spark: SparkSession, store: str, features: str) -> tuple[int, int]:
    """Number of buckets, and how often the store was compacted."""
    row = spark.read.schema("buckets int, version int").parquet(os.path.join(store, f"{features}_layout")).first()
    return row["buckets"], row["version"] or 0


def _versioned(table: str, version: int) -> str:
    return f"{table}_{version}" if version else table


def _write_partitioned(df: DataFrame, path: str, partition_cols: list[str], dynamic: bool) -> None:
    """Partitioned Parquet write, clustered by the partition columns.

    Rebalancing divides a bucket with many rows among tasks by its size, and
    puts small ones together, so neither tasks nor files are too large or too many.
    """
    writer = df.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _in_buckets(lines: DataFrame, load_id: str, buckets: int) -> DataFrame:
    """``lines`` with their partition columns; lines without a customer never reach a feature and are not kept."""
    keyed = lines.where(F.col(K).isNotNull()).withColumn("bucket", bucket_of(K, buckets))
    return keyed.withColumn("load", F.lit(str(load_id)))


def _buckets_of_load(spark: SparkSession, path: str, load_id: str) -> list[int]:
    """Buckets that hold lines of a load, found by listing folders (at most the bucket count)."""
    found = storage.partition_values(spark, os.path.join(path, "bucket=*", f"load={load_id}"), "bucket")
    return sorted({int(b) for b in found})


def land(batch: DataFrame, store: str, table: str, load_id: str, buckets: int) -> None:
    """Land ``batch`` under ``load_id`` in place of what came under it before."""
    spark = batch.sparkSession
    path = os.path.join(store, table)
    lines = _in_buckets(batch, load_id, buckets)
    before = _buckets_of_load(spark, path, load_id)
    if before:
        # A row without a customer takes the place of the old lines where the new batch has none.
        emptied = spark.createDataFrame([(b, str(load_id)) for b in before], "bucket int, load string")
        lines = lines.unionByName(emptied, allowMissingColumns=True)
    _write_partitioned(lines, path, ["bucket", "load"], dynamic=True)


def _landed(spark: SparkSession, store: str, table: str, schema: T.StructType, touched: list[int] | None) -> DataFrame:
    path = os.path.join(store, table)
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    landed_schema = T.StructType(
        schema.fields + [T.StructField("bucket", T.IntegerType()), T.StructField("load", T.StringType())]
    )
    df = spark.read.schema(landed_schema).parquet(path).where(F.col(K).isNotNull())
    if touched is not None:
        df = df.where(F.col("bucket").isin(touched))
    return df.select(*schema.fieldNames())


def _load_customers(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """Customer ids landed under ``load_id`` (reads only the key column)."""
    buckets = _buckets_of_load(spark, path, load_id)
    landed = spark.read.schema(f"{K} long, bucket int, load string").parquet(path) if buckets else None
    if landed is None:
        return spark.createDataFrame([], f"{K} long")
    return landed.where(F.col("bucket").isin(buckets) & (F.col("load") == F.lit(str(load_id)))).select(K)


# Up to so many changed customers (8 bytes each) are sent to every task, to drop other lines where they are read.
# Beyond, all lines of the touched buckets are summed up, and the customers picked from the result.
MAX_SENT_CUSTOMERS = 1_000_000


# Receipts are dealt to tasks by so many rows. Mostly zeros, the sums shuffle so small that dividing them by
# their bytes would give a task millions of rows, which take up ten times the memory.
SUMS_A_TASK = 500_000


def _journal(store: str, features: str) -> str:
    return os.path.join(store, f"{features}_journal")


def _listed(spark: SparkSession, store: str, features: str) -> DataFrame:
    """Customers whose features an earlier refresh may have left out of date, by its load."""
    path, schema = _journal(store, features), f"{K} long, load string"
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(K).isNotNull())


def _list_customers(
    spark: SparkSession, store: str, features: str, batches: dict[str, DataFrame], load_id: str
) -> tuple[DataFrame, list[str]]:
    """Write the customers that landing ``batches`` changes into the journal, before anything else happens.

    Returns them with those that earlier refreshes left there, and the loads of all these entries.
    """
    listed = _listed(spark, store, features)
    loads = [r["load"] for r in listed.select("load").distinct().collect()]
    parts = [listed.select(K)]
    for table, batch in batches.items():
        parts += [batch.select(K), _load_customers(spark, os.path.join(store, table), load_id)]
    storage.checkpoint_dir(spark)
    changed = reduce(DataFrame.union, parts).where(F.col(K).isNotNull()).distinct().checkpoint(eager=True)
    entry = changed.withColumn("load", F.lit(str(load_id)))
    _write_partitioned(entry, _journal(store, features), ["load"], dynamic=True)
    # Read back, as a checkpoint would impose its few partitions of ids on the far larger tables joined with it.
    written = _listed(spark, store, features).where(F.col("load") == F.lit(str(load_id)))
    return written.select(K), sorted({*loads, str(load_id)})


def _strike_out(spark: SparkSession, store: str, features: str, loads: list[str]) -> None:
    """Empty the journal's entries of ``loads``; an entry without a customer stays."""
    done = spark.createDataFrame([(None, load) for load in loads], f"{K} long, load string")
    _write_partitioned(done, _journal(store, features), ["load"], dynamic=True)


def _refresh(
    spark: SparkSession, store: str, features: str, batches: dict[str, DataFrame], load_id: str,
    rebuild: Callable[[list[int], int, DataFrame, bool], None],
) -> list[int]:
    """Land ``batches`` (by table) and renew the features of all customers whose lines change."""
    buckets, _ = _layout(spark, store, features)
    changed, loads = _list_customers(spark, store, features, batches, load_id)
    touched = sorted(r["bucket"] for r in changed.select(bucket_of(K, buckets).alias("bucket")).distinct().collect())
    for table, batch in batches.items():
        land(batch, store, table, load_id, buckets)
    if touched:
        few = changed.count() <= MAX_SENT_CUSTOMERS
        rebuild(touched, buckets, F.broadcast(changed) if few else changed, few)
    _strike_out(spark, store, features, loads)
    return touched


def _only(rows: DataFrame, customers: DataFrame | None) -> DataFrame:
    return rows if customers is None else rows.join(customers, K, "left_semi")


def _merge_touched(
    spark: SparkSession,
    store: str,
    table: str,
    schema: T.StructType,
    fresh: DataFrame,
    touched: list[int],
    customers: DataFrame,
) -> DataFrame:
    """Stored rows of the touched buckets, with the rows of ``customers`` replaced by ``fresh``.

    The result is checkpointed (a reliable checkpoint in the shared checkpoint
    folder) because it is about to overwrite the partitions it was read from.
    """
    storage.checkpoint_dir(spark)
    with_bucket = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])
    path = os.path.join(store, table)
    stored = spark.read.schema(with_bucket).parquet(path).where(F.col("bucket").isin(touched))
    kept = stored.select(*schema.fieldNames()).join(customers, K, "left_anti")
    return kept.unionByName(fresh.select(*schema.fieldNames())).checkpoint(eager=True)


def _write_features(df: DataFrame, store: str, table: str, buckets: int, touched: list[int] | None) -> None:
    path = os.path.join(store, table)
    with_bucket = df.withColumn("bucket", bucket_of(K, buckets))
    _write_partitioned(with_bucket, path, ["bucket"], dynamic=touched is not None)


def rebuild_order_features(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    touched: list[int] | None,
    buckets: int,
    as_of: str = schemas.DEFAULT_AS_OF,
    customers: DataFrame | None = None,
    few: bool = True,
) -> None:
    """Recompute the order feature rows of ``touched`` buckets (all when None).

    With ``customers``, only those customers' rows change (see :func:`_merge_touched`).
    If they are ``few``, other customers' sums are dropped first.
    """
    _, version = _layout(spark, store, ORDER_FEATURES)
    landed = [_landed(spark, store, _versioned(table, version), SUMS_SCHEMA, touched) for table in (RECEIPTS, RETURNS)]
    sums = _only(landed[0].union(landed[1]), customers if few else None)
    tasks = max(1, math.ceil(sums.count() / SUMS_A_TASK))
    own = activity.activity_of_sums(activity.merged_sums(sums.repartition(tasks, K, activity.R)))
    table = feature_tables.order_table_of(_only(shoppers, customers), own, as_of)
    if customers is not None and touched is not None:
        table = _merge_touched(spark, store, ORDER_FEATURES, schemas.ORDER_TABLE, table, touched, customers)
    _write_features(table, store, ORDER_FEATURES, buckets, touched)


def rebuild_session_features(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    touched: list[int] | None,
    buckets: int,
    customers: DataFrame | None = None,
    few: bool = True,
) -> None:
    """Recompute the session feature rows of ``touched`` buckets (all when None).

    With ``customers``, only those customers' rows change (see :func:`_merge_touched`).
    If they are ``few``, other customers' sessions are dropped first.
    """
    sessions = _only(_landed(spark, store, SESSIONS, schemas.WEB_SESSIONS, touched), customers if few else None)
    table = feature_tables.build_session_feature_table(_only(shoppers, customers), sessions)
    if customers is not None and touched is not None:
        table = _merge_touched(spark, store, SESSION_FEATURES, schemas.SESSION_TABLE, table, touched, customers)
    _write_features(table, store, SESSION_FEATURES, buckets, touched)


def _sums_by_table(spark: SparkSession, receipt_lines: DataFrame | None, return_lines: DataFrame | None) -> dict[str, DataFrame]:
    """What the given lines add to the sums, for the table that keeps it."""
    no_receipts, no_returns = (spark.createDataFrame([], s) for s in (schemas.RECEIPT_LINES, schemas.RETURN_LINES))
    parts = {}
    if receipt_lines is not None:
        parts[RECEIPTS] = activity.line_parts(receipt_lines, no_returns)
    if return_lines is not None:
        parts[RETURNS] = activity.line_parts(no_receipts, return_lines)
    return parts


def create_order_store(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    receipt_lines: DataFrame,
    return_lines: DataFrame,
    load_id: str = "initial",
    buckets: int = DEFAULT_BUCKETS,
    as_of: str = schemas.DEFAULT_AS_OF,
) -> DataFrame:
    """Start an order feature store from a first load, replacing any earlier store."""
    cust.require_consistent_keys(shoppers)
    _save_layout(spark, store, ORDER_FEATURES, buckets)
    for table, sums in _sums_by_table(spark, receipt_lines, return_lines).items():
        _write_partitioned(
            _in_buckets(sums, load_id, buckets), os.path.join(store, table), ["bucket", "load"], dynamic=False
        )
    rebuild_order_features(spark, store, shoppers, None, buckets, as_of)
    return read_order_store(spark, store)


def refresh_order_store(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    receipt_batch: DataFrame | None,
    return_batch: DataFrame | None,
    load_id: str,
    as_of: str = schemas.DEFAULT_AS_OF,
    check_keys: bool = True,
) -> list[int]:
    """Merge a batch of receipt and/or return lines; return the buckets rewritten.

    ``check_keys`` can be off when the caller has just checked ``shoppers``.
    """
    if check_keys:
        cust.require_consistent_keys(shoppers)
    _, version = _layout(spark, store, ORDER_FEATURES)
    if version and _closed_loads(spark, store, version).where(F.col("load") == F.lit(str(load_id))).count():
        raise ClosedLoad(f"load {load_id} was merged with others when the store was compacted")
    sums = _sums_by_table(spark, receipt_batch, return_batch)
    batches = {_versioned(table, version): part for table, part in sums.items()}

    def rebuild(touched: list[int], buckets: int, customers: DataFrame, few: bool) -> None:
        rebuild_order_features(spark, store, shoppers, touched, buckets, as_of, customers, few)

    return _refresh(spark, store, ORDER_FEATURES, batches, load_id, rebuild)


def _closed_loads(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.schema("load string").parquet(os.path.join(store, _versioned("closed_loads", version)))


def compact_order_store(spark: SparkSession, store: str, keep_loads: list[str]) -> list[str]:
    """Merge the sums of all loads but ``keep_loads`` into one, and return the folders that are no longer read.

    Every batch adds files, and old loads are hardly ever corrected, so merge them
    from time to time while no refresh runs. Keep the loads that may still be
    delivered again, such as the latest of a stream: a merged load is refused
    from then on. The merged tables are written beside the old ones, and the store
    turns to them in one last step, so a compaction that stops half-way changes
    nothing. The caller deletes the folders returned.
    """
    buckets, version = _layout(spark, store, ORDER_FEATURES)
    merged, kept = f"merged-{version + 1}", [str(load) for load in keep_loads]
    closed = [_closed_loads(spark, store, version)] if version else []
    for table in (RECEIPTS, RETURNS):
        path = os.path.join(store, _versioned(table, version))
        schema = T.StructType([*SUMS_SCHEMA.fields, T.StructField("bucket", T.IntegerType()), T.StructField("load", T.StringType())])
        landed = spark.read.schema(schema).parquet(path)
        closed.append(landed.where(~F.col("load").isin(kept)).select("load"))
        load = F.when(F.col("load").isin(kept), F.col("load")).otherwise(merged)
        sums = activity.merged_sums(landed.where(F.col(K).isNotNull()).withColumn("load", load), by=("bucket", "load"))
        _write_partitioned(sums, os.path.join(store, _versioned(table, version + 1)), ["bucket", "load"], dynamic=False)
    storage.write_parquet(reduce(DataFrame.union, closed).distinct(), os.path.join(store, _versioned("closed_loads", version + 1)))
    _save_layout(spark, store, ORDER_FEATURES, buckets, version + 1)
    return [os.path.join(store, _versioned(table, version)) for table in (RECEIPTS, RETURNS)]


def _read_features(spark: SparkSession, store: str, table: str, schema: T.StructType) -> DataFrame:
    with_bucket = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(with_bucket).parquet(os.path.join(store, table)).select(*schema.fieldNames())


def read_order_store(spark: SparkSession, store: str) -> DataFrame:
    """The order feature table of a store."""
    return _read_features(spark, store, ORDER_FEATURES, schemas.ORDER_TABLE)


def create_session_store(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    web_sessions: DataFrame,
    load_id: str = "initial",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Start a session feature store from a first load, replacing any earlier store."""
    cust.require_consistent_keys(shoppers)
    _save_layout(spark, store, SESSION_FEATURES, buckets)
    _write_partitioned(
        _in_buckets(web_sessions, load_id, buckets), os.path.join(store, SESSIONS), ["bucket", "load"], dynamic=False
    )
    rebuild_session_features(spark, store, shoppers, None, buckets)
    return read_session_store(spark, store)


def refresh_session_store(
    spark: SparkSession,
    store: str,
    shoppers: DataFrame,
    session_batch: DataFrame,
    load_id: str,
    check_keys: bool = True,
) -> list[int]:
    """Merge a batch of web sessions; customers seen for the first time get a row.

    ``check_keys`` can be off when the caller has just checked ``shoppers``.
    """
    if check_keys:
        cust.require_consistent_keys(shoppers)

    def rebuild(touched: list[int], buckets: int, customers: DataFrame, few: bool) -> None:
        rebuild_session_features(spark, store, shoppers, touched, buckets, customers, few)

    return _refresh(spark, store, SESSION_FEATURES, {SESSIONS: session_batch}, load_id, rebuild)


def read_session_store(spark: SparkSession, store: str) -> DataFrame:
    """The session feature table of a store."""
    return _read_features(spark, store, SESSION_FEATURES, schemas.SESSION_TABLE)
