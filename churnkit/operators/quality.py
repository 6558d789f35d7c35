"""Data-quality reports over the inputs and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas

K = schemas.KEY


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of occurrences.

    Grouping treats NULL as equal to NULL; the count is combined map-side.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def orphan_counts(source: str, activity: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """One row for ``activity``: rows, NULL-customer rows, unknown-customer rows and ids.

    Rows are first counted per customer id (one row per id leaves each task),
    then the per-id counts are matched against the customer keys, so the join
    moves ids, not activity rows.
    """
    per_id = activity.groupBy(K).agg(F.count(F.lit(1)).alias("n"))
    known = customer_keys.select(K, F.lit(True).alias("known"))
    flagged = per_id.join(known, K, "left")
    unknown = F.col(K).isNotNull() & F.col("known").isNull()
    return flagged.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(K).isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "null_customer_rows"
        ),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("long").alias(
            "unknown_customer_rows"
        ),
        F.count_if(unknown).alias("unknown_customers"),
    )


def _is_missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_column_report(df: DataFrame) -> DataFrame:
    """Per column of ``df``: 1-based position, name, missing values (NULL or NaN), kept.

    One pass over ``df`` computes every count; the single result row is then
    turned into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        *[F.count_if(_is_missing(f)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"c{i}").cast("long").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .select(
            F.col("position").cast("int"),
            "column_name",
            "nulls",
            (F.col("nulls") == 0).alias("kept"),
        )
    )


def drop_columns_with_nulls(df: DataFrame) -> DataFrame:
    """``df`` without the columns that hold any NULL or NaN (column order kept).

    Which columns survive depends on the data, so this runs one counting job.
    """
    report = null_column_report(df).where("kept").select("column_name").collect()
    keep = {r["column_name"] for r in report}
    return df.select([c for c in df.columns if c in keep])
