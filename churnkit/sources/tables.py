"""Typed readers for the churn tables stored as Parquet.

Each reader selects the declared columns by name and casts them to the
declared types, so Catalyst prunes every other column at the scan and pushes
filters applied later down to the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``shoppers``, ``receipt_lines`` ...) from ``data_dir``."""
    schema = schemas.TABLE_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_lines")


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "return_lines")


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
