"""Ranks over a whole table, and groups of equal size cut from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.sources import storage

_POSITION_BITS = 33


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``, its place from 0 on when all rows are sorted by ``order``.

    The sort spreads the rows over many tasks by ranges. A row's rank is its place
    in its partition plus the sizes of the partitions before it: one number per
    partition, so the window over them is small and no task sees all rows. The
    sorted rows are checkpointed, which fixes their places.
    """
    storage.checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", _POSITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn("rank", F.col("_offset") + place).drop("_id", "_part", "_offset")


def equal_groups(rank: Column, n_rows: int, n_groups: int) -> Column:
    """The group, from 1 on, of a rank from 0 on; sizes differ by one at most, larger groups first."""
    size, larger = divmod(n_rows, n_groups)
    in_larger = larger * (size + 1)
    first = F.floor(rank / F.lit(size + 1))
    others = larger + F.floor((rank - in_larger) / F.lit(max(size, 1)))
    return (F.when(rank < in_larger, first).otherwise(others) + 1).cast("int")
