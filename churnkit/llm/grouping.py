"""Groups of rows for numpy code, and the connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm import tables


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Slices of a stream sorted by ``key``, one for each value of it."""
    open_: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if open_ and open_[0][key][0].as_py() != keys[0]:
            yield pa.concat_tables(open_).combine_chunks()
            open_ = []
        for start, end in zip(cuts, cuts[1:]):
            if start:
                yield pa.concat_tables(open_).combine_chunks()
                open_ = []
            open_.append(table.slice(start, end - start))
    if open_:
        yield pa.concat_tables(open_).combine_chunks()


def _joined(groups: Iterator[pa.Table], at_least: int) -> Iterator[pa.Table]:
    open_, n_rows = [], 0
    for group in groups:
        open_.append(group)
        n_rows += len(group)
        if n_rows >= at_least:
            yield pa.concat_tables(open_).combine_chunks()
            open_, n_rows = [], 0
    if open_:
        yield pa.concat_tables(open_).combine_chunks()


def map_groups(
    rows: DataFrame, key: str, change: Callable[[pa.Table], pa.Table | None], schema: str, at_least: int = 1
) -> DataFrame:
    """Apply ``change`` to all rows of each value of the long column ``key``.

    Groups stream by in key order, so a task holds one of them and not its
    partition, and many small groups cost little. Callers bound their size. Whole groups are
    put together until they have ``at_least`` rows.
    """

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, n_rows = [], 0
        for group in _joined(_runs(batches, key), at_least):
            made = change(group)
            if made is not None and len(made):
                ready.append(made)
                n_rows += len(made)
            if n_rows > 10_000:
                yield from pa.concat_tables(ready).combine_chunks().to_batches()
                ready, n_rows = [], 0
        if ready:
            yield from pa.concat_tables(ready).combine_chunks().to_batches()

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(changed, schema)


def in_blocks(rows: DataFrame, key: str, n_blocks: str, member: str) -> DataFrame:
    """Deal groups that are too large for one task as pairs of blocks.

    ``n_blocks`` is a column with the number of blocks of the row's group. Every
    two members of a group meet in the group of one pair of blocks, whose key
    replaces ``key``.
    """
    own = F.pmod(F.xxhash64(member), F.col(n_blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col(n_blocks).cast("int") - 1))
    dealt = rows.withColumn("__own", own).withColumn("__other", other)
    pair = F.when(F.col(n_blocks) == 1, F.col(key)).otherwise(
        F.xxhash64(key, F.least("__own", "__other"), F.greatest("__own", "__other"))
    )
    return dealt.withColumn(key, pair).drop("__own", "__other", n_blocks)


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b: long).

    Each round links the neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    Rounds grow with the logarithm of the longest chain. Each one is written
    out, and no node's neighbours are ever gathered in one place.
    """
    links = tables.stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = tables.stored(smaller.filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
