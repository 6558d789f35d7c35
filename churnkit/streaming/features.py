"""Streaming upkeep of the feature tables and of the receipt feed.

Every job is a Structured Streaming query whose ``foreachBatch`` merges the
micro-batch into a feature store (see :mod:`churnkit.plans.refresh`) under
the load id ``stream-<batch id>``. The query's checkpoint records which
source files each batch id covered; after a stop or a lost executor the query
restarts from it, and a batch that is run again lands under the same load id
and so replaces, never adds. Rows carry no watermark: late rows (old times
arriving after newer ones) count like any other, because each merge
recomputes the touched customers from all their landed lines.

Keep a store and its checkpoint together: a new checkpoint over an old store
would number batches from 0 again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnkit import schemas
from churnkit.operators import customers as cust
from churnkit.plans import refresh
from churnkit.sources import feeds, storage

KIND = "_kind"
TRIGGER_INTERVAL = "30 seconds"


def read_table_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``table`` rows arriving in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def read_feed_stream(spark: SparkSession, source_dir: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the raw data files arriving in a feed directory, as a stream."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return feeds.directory_lines(reader, source_dir, feed)


def _start(
    stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start ``handler`` per micro-batch: once over what is there, or every ``interval``."""
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _ensure_order_store(spark: SparkSession, store: str, shoppers: DataFrame, buckets: int, as_of: str) -> None:
    if not storage.path_exists(spark, f"{store}/{refresh.ORDER_FEATURES}"):
        empty_receipts = spark.createDataFrame([], schemas.RECEIPT_LINES)
        empty_returns = spark.createDataFrame([], schemas.RETURN_LINES)
        refresh.create_order_store(spark, store, shoppers, empty_receipts, empty_returns, buckets=buckets, as_of=as_of)


def order_features_stream(
    spark: SparkSession,
    shoppers: DataFrame,
    receipt_stream: DataFrame,
    return_stream: DataFrame,
    store: str,
    checkpoint: str,
    buckets: int = refresh.DEFAULT_BUCKETS,
    as_of: str = schemas.DEFAULT_AS_OF,
    available_now: bool = True,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep the order feature table in ``store`` current from receipt and return streams.

    Both streams run as one query (a union tagged by kind), so their merges
    into the store happen one after the other, never concurrently.
    """
    cust.require_consistent_keys(shoppers)
    _ensure_order_store(spark, store, shoppers, buckets, as_of)
    receipt_cols = schemas.RECEIPT_LINES.fieldNames()
    return_cols = schemas.RETURN_LINES.fieldNames()
    all_cols = list(dict.fromkeys(return_cols + receipt_cols))
    types = {f.name: f.dataType for f in schemas.RECEIPT_LINES.fields + schemas.RETURN_LINES.fields}

    def tagged(stream: DataFrame, kind: str, cols: list[str]) -> DataFrame:
        return stream.select(
            F.lit(kind).alias(KIND),
            *[F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c) for c in all_cols],
        )

    activity = tagged(receipt_stream, "receipt", receipt_cols).unionByName(
        tagged(return_stream, "return", return_cols)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresh.refresh_order_store(
                spark,
                store,
                shoppers,
                batch.where(F.col(KIND) == "receipt").select(*receipt_cols),
                batch.where(F.col(KIND) == "return").select(*return_cols),
                load_id=f"stream-{batch_id}",
                as_of=as_of,
                check_keys=False,
            )
        finally:
            batch.unpersist()

    return _start(activity, merge, checkpoint, available_now, "order_features_stream", interval)


def session_features_stream(
    spark: SparkSession,
    shoppers: DataFrame,
    session_stream: DataFrame,
    store: str,
    checkpoint: str,
    buckets: int = refresh.DEFAULT_BUCKETS,
    available_now: bool = True,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep the session feature table in ``store`` current from a web-session stream."""
    cust.require_consistent_keys(shoppers)
    if not storage.path_exists(spark, f"{store}/{refresh.SESSION_FEATURES}"):
        refresh.create_session_store(
            spark, store, shoppers, spark.createDataFrame([], schemas.WEB_SESSIONS), buckets=buckets
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresh.refresh_session_store(spark, store, shoppers, batch, f"stream-{batch_id}", check_keys=False)
        finally:
            batch.unpersist()

    return _start(session_stream, merge, checkpoint, available_now, "session_features_stream", interval)


RECEIPT_FEED_TABLE = "receipt_feed"
QUARANTINE_TABLE = "quarantine"
FEED_PLACE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]


def receipt_feed_stream(
    spark: SparkSession,
    line_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append typed receipt lines from arriving feed files; quarantine rejected lines.

    ``line_stream`` carries feed lines (feed, file_name, line_no, line), each
    source file holding whole feed files. Only data files of the receipt feed
    are parsed. Each batch overwrites its own ``load`` partition of the
    receipt and quarantine tables, so a replayed batch is not appended twice.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_lines(feeds.data_lines(batch, "receipts"), schemas.RECEIPT_LINES).persist()
        try:
            load = F.lit(f"stream-{batch_id}")
            accepted = parsed.where(F.col("status") == feeds.ACCEPTED).select(
                "file_name", "line_no", *schemas.RECEIPT_LINES.fieldNames(), load.alias("load")
            )
            rejected = parsed.where(F.col("status") == feeds.REJECTED).select(
                "feed", "file_name", "line_no", "line", "reason", load.alias("load")
            )
            for df, table in ((accepted, RECEIPT_FEED_TABLE), (rejected, QUARANTINE_TABLE)):
                (
                    df.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("load")
                    .parquet(f"{target}/{table}")
                )
        finally:
            parsed.unpersist()

    return _start(line_stream, append, checkpoint, available_now, "receipt_feed_stream", interval)


def read_receipt_feed(spark: SparkSession, target: str) -> DataFrame:
    """The receipt lines appended by :func:`receipt_feed_stream`; none before the first."""
    schema = T.StructType([*FEED_PLACE, *schemas.RECEIPT_LINES.fields])
    return _read_appended(spark, f"{target}/{RECEIPT_FEED_TABLE}", schema)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The rejected lines written by :func:`receipt_feed_stream`; none if all were accepted."""
    text = lambda name: T.StructField(name, T.StringType())
    schema = T.StructType([text("feed"), *FEED_PLACE, text("line"), text("reason")])
    return _read_appended(spark, f"{target}/{QUARANTINE_TABLE}", schema)


def _read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
