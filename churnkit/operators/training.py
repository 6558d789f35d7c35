"""Labelled examples, repeatable split and class balancing.

Randomness is a hash of the customer key and a seed, never a sampler's
state: a row's side or its keep/drop draw depends only on its key, so reruns,
repartitioning and executor loss give exactly the same rows. The draw is the
first 52 bits of ``md5("salt:seed:key")`` scaled to [0, 1), which any SQL
engine with md5 can reproduce. Split and balancing use different salts, so
their draws are independent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnkit import schemas
from churnkit.operators.customers import binary_label

K = schemas.KEY
TRAIN_SHARE = 0.7
SPLIT_SALT = "split"
BALANCE_SALT = "balance"
DRAW_HEX_DIGITS = 13


class MissingClass(ValueError):
    """Class balancing needs rows of both classes."""


def uniform_draw(key: Column, seed: int, salt: str) -> Column:
    """A uniform number in [0, 1) that depends only on ``key``, ``seed`` and ``salt``."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(int(seed))), key.cast("string"))
    prefix = F.substring(F.md5(text), 1, DRAW_HEX_DIGITS)
    return F.conv(prefix, 16, 10).cast("long").cast("double") / F.lit(float(16**DRAW_HEX_DIGITS))


def _complete(columns: list[str], schema: T.StructType) -> Column:
    types = {f.name: f.dataType for f in schema.fields}
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds)


def joined_feature_tables(order_table: DataFrame, session_table: DataFrame) -> DataFrame:
    """Customers present in both feature tables, all 71 columns in table order."""
    return order_table.join(session_table, K, "inner").select(
        *schemas.ORDER_TABLE_COLUMNS, *schemas.SESSION_TABLE_COLUMNS[1:]
    )


def drop_incomplete_rows(joined: DataFrame) -> DataFrame:
    """Rows whose 69 features are all present (not NULL, not NaN)."""
    return joined.where(_complete(schemas.FEATURE_COLUMNS, joined.schema))


def fill_incomplete_rows(joined: DataFrame) -> DataFrame:
    """All rows, with 0 for each missing feature (NULL or NaN)."""
    return joined.fillna(0, schemas.FEATURE_COLUMNS)


def feature_array(columns: list[str] | None = None) -> Column:
    """The features as ``array<double>`` in the fixed feature order."""
    return F.array(*[F.col(c).cast("double") for c in (columns or schemas.FEATURE_COLUMNS)])


def assemble_features(complete: DataFrame) -> DataFrame:
    """Key and the 69-value feature array of every complete row."""
    return complete.select(K, feature_array().alias("features"))


def training_examples(order_table: DataFrame, session_table: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Labelled examples: key, 0/1 label and the 69-value feature array.

    Rows with a missing feature are left out, or kept with 0 in its place if ``fill_missing``.
    """
    joined = joined_feature_tables(order_table, session_table)
    complete = fill_incomplete_rows(joined) if fill_missing else drop_incomplete_rows(joined)
    return complete.select(K, binary_label().alias("label"), feature_array().alias("features"))


def label_constant(table: DataFrame, column: str = "sum_orders", cls: float = 1.0) -> DataFrame:
    """One-value examples of ``column`` all labelled ``cls``; rows with NULL value left out."""
    return table.where(F.col(column).isNotNull()).select(
        K,
        F.lit(float(cls)).alias("label"),
        F.array(F.col(column).cast("double")).alias("features"),
    )


def split_sides(examples: DataFrame, seed: int = 42, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Every example with ``side`` 'train' (probability ``train_share``) or 'test'."""
    u = uniform_draw(F.col(K), seed, SPLIT_SALT)
    return examples.withColumn(
        "side", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def train_rows(examples: DataFrame, seed: int = 42) -> DataFrame:
    return split_sides(examples, seed).where(F.col("side") == "train").drop("side")


def test_rows(examples: DataFrame, seed: int = 42) -> DataFrame:
    return split_sides(examples, seed).where(F.col("side") == "test").drop("side")


def class_sizes(df: DataFrame) -> dict[float, int]:
    """Rows per label, fetched to the driver (at most two small numbers)."""
    return {float(r["label"]): int(r["n"]) for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def balance_classes(train: DataFrame, seed: int = 42, sizes: dict[float, int] | None = None) -> DataFrame:
    """Keep the smaller class whole and each row of the larger with probability m / M.

    Counts are computed once (or passed in); the draw is a key hash, so the
    same seed keeps the same rows. Fails when a class has no rows.
    """
    sizes = sizes if sizes is not None else class_sizes(train)
    if len([v for v in sizes.values() if v > 0]) < 2 or set(sizes) != {0.0, 1.0}:
        raise MissingClass(f"class balancing needs both labels 0 and 1 among training rows, got {sizes}")
    (small_label, m), (large_label, big) = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    if m == big:
        return train
    u = uniform_draw(F.col(K), seed, BALANCE_SALT)
    keep = (F.col("label") == F.lit(small_label)) | (u < F.lit(m / big))
    return train.where(keep)


def class_counts(examples: DataFrame, seed: int = 42) -> DataFrame:
    """Rows per label over all examples (scope 'all') and over the training side ('train')."""
    sided = split_sides(examples.select(K, "label"), seed)
    return sided.groupBy("label").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("side") == "train").alias("train_rows"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("all").alias("scope"), F.col("label"), F.col("all_rows").alias("rows")),
                F.struct(F.lit("train").alias("scope"), F.col("label"), F.col("train_rows").alias("rows")),
            )
        )
    ).where(F.col("rows") > 0)


def index_labels(train: DataFrame) -> DataFrame:
    """Label index by falling frequency among training rows; ties by ascending label."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the per-label counts: at most one row per class.
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("label")))
    return counts.select("label", (rank - 1).cast("double").alias("label_index"), "rows")
