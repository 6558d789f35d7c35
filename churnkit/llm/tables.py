"""Readers of the corpus tables, each one folder or file of Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnkit.sources.storage import checkpoint_dir


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return _read(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url, html."""
    return _read(spark, data_dir, "pages")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """conv_id, turn, role, text: one row for each turn."""
    return _read(spark, data_dir, "conversations")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id, text: questions and passages that models are tested on."""
    return _read(spark, data_dir, "benchmark")


def with_field(schema: StructType, name: str, kind: str) -> StructType:
    """``schema`` with one more column, whose type is given as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Lost executors then cost no recomputation, and Spark knows the table's size
    when it chooses how to join it.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcast if it has at most ``max_rows``.

    That is some 30 MB, and saves shuffling the large table it is joined with.
    Beyond that, the join shuffles both.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def new_folder(spark: SparkSession) -> str:
    """The name of a folder that no other run uses, in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
