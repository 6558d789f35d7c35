"""Feed jobs over the ``feed_lines`` table of an input folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.sources import feeds, storage, tables


def ingest_feed(
    spark: SparkSession, data_dir: str, feed: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse one feed once and store it split by verdict; return (typed rows, rejected lines).

    The classified data lines are written in one pass, partitioned by status,
    so the accepted lines form the typed table and the rejected ones the
    feed's quarantine without parsing twice. A rerun replaces both.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "feeds")
    schema = schemas.FEED_SCHEMAS[feed]
    lines = feeds.data_lines(tables.feed_lines(spark, data_dir), feed)
    parsed = feeds.parse_lines(lines, schema).where(F.col("status") != feeds.BLANK)
    path = os.path.join(out_dir, feed)
    storage.write_parquet(parsed, path, partition_by=["status"])
    stored_schema = T.StructType(
        [f for f in parsed.schema.fields if f.name != "status"] + [T.StructField("status", T.StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(path)
    accepted = stored.where(F.col("status") == feeds.ACCEPTED).select("file_name", "line_no", *schema.fieldNames())
    rejected = stored.where(F.col("status") == feeds.REJECTED).select(
        "feed", "file_name", "line_no", "line", "reason"
    )
    return accepted, rejected


def load_feed_directories(spark: SparkSession, feeds_dir: str, data_dir: str) -> DataFrame:
    """Turn the four raw feed directories under ``feeds_dir`` into the tables that all other jobs read.

    Writes one table for each feed to ``data_dir`` and the rejected lines to
    ``quarantine.parquet`` beside them, which is returned. A rerun replaces them.
    """
    rejected = []
    for feed, schema in schemas.FEED_SCHEMAS.items():
        parsed = feeds.parse_lines(feeds.directory_lines(spark.read, os.path.join(feeds_dir, feed), feed), schema)
        accepted = parsed.where(F.col("status") == feeds.ACCEPTED).select(*schema.fieldNames())
        storage.write_parquet(accepted, tables.table_path(data_dir, schemas.FEED_TABLES[feed]))
        rejected.append(
            parsed.where(F.col("status") == feeds.REJECTED).select("feed", "file_name", "line_no", "line", "reason")
        )
    path = tables.table_path(data_dir, "quarantine")
    storage.write_parquet(reduce(DataFrame.unionByName, rejected), path)
    return spark.read.parquet(path)


def load_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shopper rows from the customer feed's data files; rejects go to its quarantine."""
    return ingest_feed(spark, data_dir, "customer")[0]


def load_receipt_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed receipt lines from the receipt feed's data files; rejects go to its quarantine."""
    return ingest_feed(spark, data_dir, "receipts")[0]


def load_return_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed return lines from the return feed's data files; rejects go to its quarantine."""
    return ingest_feed(spark, data_dir, "returns")[0]


def load_session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web-session rows from the session feed's data files; rejects go to its quarantine."""
    return ingest_feed(spark, data_dir, "websessions")[0]


def quarantine_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected data lines of all four feeds, with the reason, stored as the quarantine table."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "quarantine_feed_lines")
    path = os.path.join(out_dir, "quarantine")
    storage.write_parquet(feeds.quarantine(tables.feed_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: data or not, and lines read, accepted, rejected and blank."""
    return feeds.inventory(tables.feed_lines(spark, data_dir))


# Reference SQL (DuckDB) of the feed jobs, written out from the declared
# schemas: field i of a line is split on tab, '' and \N are NULL, and each
# type has the same text rule as the loader.
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}
_SQL_RULES = {
    "bigint": r"^-?[0-9]+$",
    "int": r"^-?[0-9]+$",
    "double": r"^-?[0-9]+(\.[0-9]+)?$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$",
}


def _classified_feed_sql(feed: str) -> str:
    schema = schemas.FEED_SCHEMAS[feed]
    values, checks = [], []
    for i, field in enumerate(schema.fields, start=1):
        v = f"CASE WHEN f[{i}] IN ('', '\\N') THEN NULL ELSE f[{i}] END"
        kind = field.dataType.simpleString()
        sql_type = _SQL_TYPES[kind]
        values.append(f"TRY_CAST({v} AS {sql_type}) AS {field.name}" if kind != "string" else f"{v} AS {field.name}")
        if kind in _SQL_RULES:
            checks.append(
                f"(({v}) IS NULL OR (regexp_matches({v}, '{_SQL_RULES[kind]}') "
                f"AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))"
            )
    ok = " AND ".join(checks) if checks else "TRUE"
    n = len(schema.fields)
    return f"""
        SELECT feed, file_name, line_no, line,
               CASE WHEN body = '' THEN 'blank'
                    WHEN len(f) = {n} AND {ok} THEN 'accepted'
                    ELSE 'rejected' END AS status,
               CASE WHEN body = '' THEN NULL
                    WHEN len(f) <> {n} THEN 'field_count'
                    WHEN NOT ({ok}) THEN 'bad_value' END AS reason,
               {", ".join(values)}
        FROM (
            SELECT *, string_split(body, chr(9)) AS f
            FROM (SELECT *, regexp_replace(line, '\\r$', '') AS body FROM feed_lines
                  WHERE feed = '{feed}' AND starts_with(file_name, '0'))
        )
    """


def _load_feed_sql(feed: str) -> str:
    cols = ", ".join(schemas.FEED_SCHEMAS[feed].fieldNames())
    return f"SELECT file_name, line_no, {cols} FROM ({_classified_feed_sql(feed)}) WHERE status = 'accepted'"


def _quarantine_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT feed, file_name, line_no, line, reason FROM ({_classified_feed_sql(feed)}) WHERE status = 'rejected'"
        for feed in schemas.FEED_SCHEMAS
    )


def _inventory_sql() -> str:
    classified = " UNION ALL ".join(
        f"SELECT feed, file_name, status FROM ({_classified_feed_sql(feed)})" for feed in schemas.FEED_SCHEMAS
    )
    feeds_list = ", ".join(f"'{f}'" for f in schemas.FEED_SCHEMAS)
    return f"""
        SELECT feed, file_name, starts_with(file_name, '0') AS is_data,
               CAST(count(*) AS BIGINT) AS lines,
               CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
               CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
               CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank
        FROM ({classified}
              UNION ALL
              SELECT feed, file_name, NULL AS status FROM feed_lines
              WHERE NOT starts_with(file_name, '0') OR feed NOT IN ({feeds_list}))
        GROUP BY feed, file_name
    """


REFERENCE_SQL = {
    "load_customer_feed": _load_feed_sql("customer"),
    "load_receipt_feed": _load_feed_sql("receipts"),
    "load_return_feed": _load_feed_sql("returns"),
    "load_session_feed": _load_feed_sql("websessions"),
    "quarantine_feed_lines": _quarantine_sql(),
    "feed_file_inventory": _inventory_sql(),
}
