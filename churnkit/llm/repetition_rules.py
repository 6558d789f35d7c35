"""Reject documents that are too short or repeat themselves.

The words of a document are sorted by suffix; intervals of equal prefixes in
that order are its repeated passages. A document fails if repeated passages
cover too much of it, or if a single one is too long. Counts of symbols and
repeated lines are reported with the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables
from churnkit.llm.suffixes import common_prefixes, suffix_array
from churnkit.llm.textarrays import Block, SpanHash, blocks, mix, word_spans

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


@dataclass(frozen=True)
class Limits:
    """What a document may hold; ``passage_words`` is the shortest passage that counts as repeated."""

    min_words: int = 10
    passage_words: int = 5
    max_repeated_percent: int = 20
    max_longest_repeat: int = 50


def _per_row(block: Block, flags: np.ndarray) -> np.ndarray:
    """Number of set flags in each row; one flag for each byte."""
    return np.diff(np.r_[0, np.cumsum(flags)][block.bounds])


def _repeated_lines(block: Block, hashes: SpanHash, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same row."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.r_[block.bounds[:-1], breaks + 1])
    starts = starts[starts < len(block.data)]
    ends = np.r_[starts[1:], len(block.data)]
    ends = ends - (block.data[ends - 1] == 10)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(block.bounds, starts, "right") - 1
    key = mix(hashes(starts, ends) ^ mix((ends - starts).astype(np.uint64))) ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    repeated = np.ones(len(key), dtype=bool)
    repeated[first] = False
    return np.bincount(row[repeated], minlength=len(block))


def measure(block: Block, passage_words: int) -> list[np.ndarray]:
    """The columns ``MEASURES`` for each row of a block."""
    rows = len(block)
    if not len(block.data):
        return [np.zeros(rows, dtype=np.int64) for _ in MEASURES]
    starts, ends, first = word_spans(block)
    hashes = SpanHash(block.data)
    n_words = np.diff(first)
    in_word = np.zeros(len(block.data) + 1, dtype=np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((block.data & 0xC0) != 0x80)

    # One sequence for all rows: words differ between rows, and each row ends in a code of its own.
    row = np.repeat(np.arange(rows), n_words)
    codes = np.empty(len(starts) + rows, dtype=np.uint64)
    place = np.arange(len(starts)) + row
    length = mix((ends - starts).astype(np.uint64))
    codes[place] = mix(hashes(starts, ends) ^ length) ^ mix(row.astype(np.uint64) + np.uint64(1))
    row_ends = first[1:] + np.arange(rows)
    codes[row_ends] = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1 << 40))
    order, rank = suffix_array(codes)
    shared = common_prefixes(codes, order)
    following = np.r_[order[1:], order[-1]][rank]
    longest = np.where(rank + 1 < len(codes), np.maximum(shared, shared[following]), shared)

    repeated = np.flatnonzero(longest >= passage_words)
    cover = np.zeros(len(codes) + 1, dtype=np.int64)
    cover[repeated] += 1
    cover -= np.bincount(repeated + longest[repeated], minlength=len(cover))
    covered = np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)]
    row_starts = np.r_[0, row_ends[:-1] + 1]
    return [
        n_words,
        _per_row(block, letters),
        _per_row(block, _IS_SYMBOL[block.data]),
        _repeated_lines(block, hashes, starts),
        covered[row_ends] - covered[row_starts],
        np.maximum.reduceat(longest, row_starts),
    ]


def with_measures(docs: DataFrame, limits: Limits = Limits(), keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the measured columns, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words and fail as too short. Rows are
    judged one by one, so repeated rows get the same verdict. A column of
    ``docs`` that has the name of a result column is replaced.
    """
    results = [*MEASURES, "base_failed", "kept"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results]
    text_at = len(keep)
    schema = docs.select(keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text_at)):
                own = batch.slice(block.first, len(block)).columns[:text_at]
                found = [pa.array(x, pa.int64()) for x in measure(block, limits.passage_words)]
                yield pa.RecordBatch.from_arrays([*own, *found], names=schema.names)

    out = docs.select(*keep, F.col("text").alias("__text")).mapInArrow(measured, schema)
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")
    )
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= limits.max_longest_repeat)
    )


def keep_unrepetitive(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    clash = {name: f"__{name}" for name in [*MEASURES, "base_failed", "kept"] if name in docs.columns}
    judged = with_measures(docs.withColumnsRenamed(clash), limits).filter("kept")
    return judged.select(*[F.col(clash.get(c, c)).alias(c) for c in docs.columns])


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    report = with_measures(tables.documents(spark, data_dir), keep=["doc_id"])
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "longest_repeat",
    )
