"""Remove every passage of a given length that occurs anywhere else in the corpus.

A passage is any run of ``LENGTH`` bytes. Comparing suffixes of the whole corpus
would mean comparing every part of it with every other, so the passages are
first dealt to shards in which all their copies meet:

1. In each run of 400 bytes, the 100-byte string with the smallest hash is its
   anchor. Equal runs have equal anchors. Neighbouring runs share one, so a
   text falls into stretches of about 550 bytes, one for each anchor.
2. Stretches whose anchor occurs once can't hold a repeated passage. Of the
   others, equal stretches repeat as a whole, wherever they are.
3. Different stretches around equal anchors go to one shard. Its suffix array,
   by Larsson-Sadakane refinement, and Kasai's common prefixes show which of
   their passages repeat. Anchors with very many different stretches are spread
   over several shards, which are then merged by binary search.
4. Each document's repeated ranges are united and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables
from churnkit.llm.grouping import in_blocks, map_groups
from churnkit.llm.suffixes import common_prefixes, suffix_array
from churnkit.llm.textarrays import Block, SpanHash, blocks, mix

LENGTH = 400
_ANCHOR = 100
_SHARD_BYTES = 1 << 20
_SHARD_STRETCHES = 1500
_POSITION_BITS = np.uint64(30)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from minima that run through blocks in both directions."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:size], forward[width - 1:width - 1 + size])


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """row, start, size, hash of the anchor and of the whole, for each stretch in a block of texts."""
    n = len(block.data)
    if n < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = SpanHash(block.data)
    starts = np.arange(n - _ANCHOR + 1)
    # The position stands in the low bits, so the minimum names the first of equal strings.
    keyed = (mix(hashes(starts, starts + _ANCHOR)) >> _POSITION_BITS << _POSITION_BITS) | starts.astype(np.uint64)
    anchor = (_sliding_minimum(keyed, LENGTH - _ANCHOR + 1) & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(block.bounds, np.arange(len(anchor)), "right") - 1
    inside = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= block.bounds[row + 1])
    anchor, row = anchor[inside], row[inside]
    if not len(inside):
        return row, inside, inside, inside, inside
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    last = np.r_[first[1:], len(inside)] - 1
    begin, end = inside[first], inside[last] + LENGTH
    at = anchor[first]
    signed = lambda x: mix(x).view(np.int64)
    size = (end - begin).astype(np.uint64)
    return row[first], begin - block.bounds[row[first]], end - begin, signed(hashes(at, at + _ANCHOR)), signed(hashes(begin, end) ^ mix(size))


def _anchored(docs: DataFrame) -> DataFrame:
    """doc_id, start, size, anchor and digest of all stretches."""
    schema = "doc_id long, start long, size long, anchor long, digest long"
    names = ["doc_id", "start", "size", "anchor", "digest"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                row, *columns = stretches(block)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids[block.first + row], *columns)], names=names)

    return docs.select("doc_id", "text").mapInArrow(found, schema)


def _cut_out(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of ``places`` (doc_id, start, size, ...) beside their other columns."""
    per_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "anchor", "n_blocks", "is_single")).alias("places"))
    schema = "doc_id long, start long, anchor long, n_blocks long, is_single boolean, bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, text, places = (c[i] for c in batch.columns)
                text = text.as_buffer()
                rows = places.values.flatten()
                start, size = rows[0].to_pylist(), rows[1].to_pylist()
                parts = pa.array([memoryview(text)[s:s + n].tobytes() for s, n in zip(start, size)], pa.binary())
                ids = pa.array([doc_id.as_py()] * len(start), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, rows[0], *rows[2:], parts], names=["doc_id", "start", "anchor", "n_blocks", "is_single", "bytes"])

    return docs.join(per_doc, "doc_id").select("doc_id", F.col("text").cast("binary"), "places").mapInArrow(cut, schema)


def repeated_starts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset at which passages begin that also begin elsewhere in ``parts``."""
    rows, offsets, digests, repeated = [], [], [], []
    for shard in blocks(parts, _SHARD_BYTES):
        row = np.repeat(np.arange(len(shard)), np.diff(shard.bounds))
        # Every part ends in a code of its own, so no match runs into the next one.
        codes = np.empty(len(row) + len(shard), dtype=np.int32)
        place = np.arange(len(row)) + row
        codes[place] = shard.data
        codes[shard.bounds[1:] + np.arange(len(shard))] = 256 + np.arange(len(shard))
        order, rank = suffix_array(codes)
        shared = common_prefixes(codes, order)
        after = np.r_[shared[order[1:]], 0][rank]
        start = np.flatnonzero(np.arange(len(row)) + LENGTH <= shard.bounds[row + 1])
        rows.append(shard.first + row[start])
        offsets.append(start - shard.bounds[row[start]])
        repeated.append(np.maximum(shared, after)[place[start]] >= LENGTH)
        digests.append(SpanHash(shard.data)(start, start + LENGTH))
    in_order = [np.sort(d) for d in digests] if len(digests) > 1 else []
    for i, own in enumerate(digests):
        for j, other in enumerate(in_order):
            if i != j and len(other):
                at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                repeated[i] |= other[at] == own
    found = np.concatenate(repeated) if repeated else np.zeros(0, dtype=bool)
    return np.concatenate(rows)[found], np.concatenate(offsets)[found]


def _repeated_in_shard(group: pa.Table) -> pa.Table | None:
    """Ranges of single stretches that repeat in other stretches of the shard."""
    # Stretches of a divided anchor stand in several groups, and a shard can hold more than one of these.
    place = np.stack([group["doc_id"].to_numpy(), group["start"].to_numpy()])
    _, first = np.unique(place, axis=1, return_index=True)
    if len(first) < 2:
        return None
    if len(first) < len(group):
        group = group.take(np.sort(first)).combine_chunks()
    row, offset = repeated_starts(group["bytes"].chunk(0))
    single = group["is_single"].to_numpy()[row]
    row, offset = row[single], offset[single]
    if not len(row):
        return None
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(offset) != 1)])
    last = np.r_[first[1:], len(row)] - 1
    begin = group["start"].to_numpy()[row[first]] + offset[first]
    return pa.table({"doc_id": group["doc_id"].to_numpy()[row[first]], "start": begin, "size": offset[last] - offset[first] + LENGTH})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, start and size of byte ranges that passages with another occurrence cover; they may overlap.

    An anchor can stand in a third of all stretches. What the stretches are joined with is therefore
    stored first: Spark then sends it to all tasks if it is small, or can divide the anchor's partition.
    """
    anchored = tables.stored(_anchored(docs))
    anchors = tables.stored(
        anchored.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varies"))
    )
    candidates = tables.stored(anchored.join(tables.sent_if_small(anchors), "anchor"))
    distinct = tables.stored(
        candidates.groupBy("anchor", "digest", "varies").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "size")).alias("first"))
    )
    copied = tables.sent_if_small(distinct.filter("n > 1").select("anchor", "digest"))
    whole = candidates.join(copied, ["anchor", "digest"]).select("doc_id", "start", "size")
    varied = distinct.filter("varies")
    divided = tables.stored(
        varied.groupBy("anchor").agg(F.ceil(F.count("*") / _SHARD_STRETCHES).alias("n_blocks")).filter("n_blocks > 1")
    )
    places = varied.join(tables.sent_if_small(divided), "anchor", "left").select(
        "first.*", "anchor", F.coalesce("n_blocks", F.lit(1)).alias("n_blocks"), (F.col("n") == 1).alias("is_single")
    )
    parts = in_blocks(_cut_out(docs, places).withColumn("__at", F.xxhash64("doc_id", "start")), "anchor", "n_blocks", "__at").drop("__at")
    partly = map_groups(parts, "anchor", _repeated_in_shard, "doc_id long, start long, size long", at_least=_SHARD_STRETCHES)
    return whole.union(partly)


def _without(text: memoryview, ranges: pa.StructArray) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs and what is left of a text."""
    if not len(ranges):
        return 0, 0, bytes(text)
    start, size = (x.to_numpy(zero_copy_only=False) for x in ranges.flatten())
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate((start + size)[order])
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    begin, end = start[first], reach[np.r_[first[1:], len(start)] - 1]
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
    return int((end - begin).sum()), len(begin), kept


def remove_repeats(docs: DataFrame, digest_only: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of each row of ``docs`` (doc_id: long, text).

    Passages are judged on the input, so all their copies go. Null and empty
    texts stay empty. The cut is made between bytes and may split a character.
    With ``digest_only`` the SHA-256 of what is left takes its place. Rows
    must have distinct ids; extra columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    last, kind = ("kept_sha256 string", pa.string()) if digest_only else ("kept binary", pa.binary())
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}"
    arrow = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")), (last.split()[0], kind)])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column(1), batch.column(2)):
                text = memoryview(text.as_buffer())
                n_removed, n_spans, kept = _without(text, own.values if own.is_valid else ())
                rows.append((len(text), n_removed, n_spans, sha256(kept).hexdigest() if digest_only else kept))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), arrow.types[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow) if rows else arrow.empty_table().to_batches()[0]

    return docs.join(ranges, "doc_id", "left").select("doc_id", F.col("text").cast("binary"), "ranges").mapInArrow(removed, schema)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document of the ``documents`` table, and a digest of the rest."""
    return remove_repeats(tables.documents(spark, data_dir), digest_only=True)
