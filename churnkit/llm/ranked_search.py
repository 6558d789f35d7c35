"""Ranked search: the documents that match each query best, by words they share.

A word counts more the fewer documents hold it, more often repeated words count
more with falling returns, and long documents count less. The queries are a
stated set, small beside the corpus; documents are read in blocks.

1. One pass over the texts keeps, for every document, its length and how often it
   holds each word that some query asks for. Everything else works on that table.
2. In a block of documents, each word has a list of those that hold it. Setting one
   bit a word gives every document a mask of the query's words that it holds.
3. Documents with equal masks form a group, and a group can't score more than the
   largest gains of its words together. Groups are scored from the most promising
   one on, until no other can reach the best documents found so far.
4. The best documents of all tasks are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm import tables
from churnkit.llm.textarrays import FOLDED_CODES, SpanHash, blocks, word_spans

#: Every ASCII character but letters and digits separates terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: So many pairs of query and term are searched for in one pass over the documents.
_TERMS_AT_ONCE = 1_000_000
_MASK_BITS = 32


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id and term for each distinct term of ``queries`` (item_id, text), A-Z read as a-z."""
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"({TERM})"))
    return queries.filter("item_id is not null").select(F.col("item_id").cast("long"), F.explode(terms).alias("term")).distinct()


def _term_hashes(terms: list[str]) -> np.ndarray:
    found = [SpanHash(b.data, FOLDED_CODES)(b.bounds[:-1], b.bounds[1:]) for b in blocks(pa.array(terms, pa.string()))]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _occurrences(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """doc_id, n_terms, terms and counts of documents with terms; ``asked`` has the sorted hashes of wanted ones."""
    wanted = docs.sparkSession.sparkContext.broadcast(asked)
    kinds = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                starts, ends, first = word_spans(block, _BETWEEN_TERMS)
                if not len(starts):
                    continue
                hashes = SpanHash(block.data, FOLDED_CODES)(starts, ends)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == hashes)
                row = np.searchsorted(first, hit, "right") - 1
                pair, count = np.unique(row * len(known) + place[hit], return_counts=True)
                row, term = np.divmod(pair, len(known))
                offsets = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, count)]
                own = ids[block.first:block.first + len(block)]
                made = pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(np.diff(first), pa.int64()), *lists], schema=kinds)
                yield made.filter(pa.array(np.diff(first) > 0))

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    return tables.stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, schema))


@dataclass
class BlockIndex:
    """For a block of documents, those that hold each term and what the term adds to their scores."""

    doc_ids: np.ndarray
    holders: np.ndarray
    gains: np.ndarray
    bounds: np.ndarray
    most: np.ndarray = field(init=False)

    def __post_init__(self):
        filled = np.flatnonzero(np.diff(self.bounds))
        self.most = np.zeros(len(self.bounds) - 1, np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.bounds[filled])

    @classmethod
    def of(cls, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, all_terms: int) -> BlockIndex:
        doc_ids, n_terms = (batch.column(i).to_numpy() for i in (0, 1))
        terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        doc = np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets.to_numpy()))
        length = 10 + 90 * n_terms * n_docs // all_terms
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
        by_term = np.argsort(terms, kind="stable")
        return cls(doc_ids, doc[by_term], gains[by_term], np.searchsorted(terms[by_term], np.arange(len(weights) + 1)))

    def of_term(self, term: int) -> slice:
        return slice(self.bounds[term], self.bounds[term + 1])


def _groups(index: BlockIndex, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents grouped by the mask of ``terms`` they hold: documents in order, first of each group, most it can score."""
    mask = np.zeros(len(index.doc_ids), np.int64)
    for start in range(0, len(terms), _MASK_BITS):
        if start:  # the masks so far are numbered, which leaves room for more bits
            mask = np.unique(mask, return_inverse=True)[1] << _MASK_BITS
        for bit, term in enumerate(terms[start:start + _MASK_BITS]):
            mask[index.holders[index.of_term(term)]] |= 1 << bit
    held = np.flatnonzero(mask)
    held = held[np.argsort(mask[held], kind="stable")]
    first = np.flatnonzero(np.r_[True, np.diff(mask[held]) != 0]) if len(held) else held
    most, one_of_each = np.zeros(len(index.doc_ids), np.int64), np.zeros(len(index.doc_ids), bool)
    one_of_each[held[first]] = True
    for term in terms:
        holders = index.holders[index.of_term(term)]
        most[holders[one_of_each[holders]]] += index.most[term]
    return held, np.r_[first, len(held)], most[held[first]]


def _scores(index: BlockIndex, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Scores of a few documents (sorted places in the block)."""
    scores = np.zeros(len(docs), np.int64)
    for term in terms:
        own = index.of_term(term)
        holders = index.holders[own]
        if len(holders):
            place = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += np.where(holders[place] == docs, index.gains[own][place], 0)
    return scores


def best_of_block(index: BlockIndex, terms: np.ndarray, found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` documents among ``found`` and the block, as rows of score and doc_id, best first."""
    held, first, most = _groups(index, terms)
    order = np.argsort(-most, kind="stable")
    sizes = np.cumsum(np.diff(first)[order])
    at, at_once = 0, 2 * top
    while at < len(order):
        # The most promising groups are scored together, and twice as many documents each time.
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + at_once)) + 1
        least = max(1, found[-1, 0] if len(found) == top else 1)
        end = min(end, int(np.searchsorted(-most[order], -least, "right")))
        if end <= at:
            break
        docs = np.sort(np.concatenate([held[first[g]:first[g + 1]] for g in order[at:end]]))
        found = np.concatenate([found, np.stack([_scores(index, terms, docs), index.doc_ids[docs]], axis=1)])
        found = found[found[:, 0] > 0]
        found = found[np.lexsort((found[:, 1], -found[:, 0]))[:top]]
        at, at_once = end, 2 * at_once
    return found


def _search(docs: DataFrame, asked: list[tuple[int, str]], top: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each task, for the (item_id, term) pairs ``asked``."""
    schema = "item_id long, doc_id long, score long"
    if not asked:
        return docs.sparkSession.createDataFrame([], schema)
    terms = sorted({term for _, term in asked})
    hashes = _term_hashes(terms)
    order = np.argsort(hashes)
    number = {terms[i]: n for n, i in enumerate(order.tolist())}
    occurrences = _occurrences(docs, hashes[order])
    n_docs, all_terms = occurrences.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, held_by in occurrences.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))
    items: dict[int, list[int]] = {}
    for item, term in asked:
        if weights[number[term]] > 0:
            items.setdefault(item, []).append(number[term])
    shared = docs.sparkSession.sparkContext.broadcast((weights, {item: np.array(sorted(own)) for item, own in items.items()}))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = shared.value
        found = {item: np.zeros((0, 2), np.int64) for item in items}
        for batch in batches:
            if len(batch):
                index = BlockIndex.of(batch, weights, n_docs, all_terms)
                found = {item: best_of_block(index, items[item], best, top) for item, best in found.items()}
        sizes = [len(best) for best in found.values()]
        if sum(sizes):
            score, doc = np.concatenate(list(found.values())).T
            columns = [pa.array(x, pa.int64()) for x in (np.repeat(list(found), sizes), doc, score)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return occurrences.mapInArrow(searched, schema)


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents of ``docs`` for each of ``queries``.

    ``docs`` has distinct doc_id and text, ``queries`` item_id and text. Rows of
    ``queries`` with equal ids are one query, and those without id are left out. Null and
    empty texts hold no terms and are never found, nor is anything for a query without
    terms. Equal scores are ranked by doc_id. A very large set of queries is searched for in
    several passes, as their terms are sent to every task.
    """
    asked = tables.stored(query_terms(queries))
    passes = max(1, -(-asked.count() // _TERMS_AT_ONCE))
    of_pass = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    best = [
        _search(docs, [tuple(row) for row in asked.filter(of_pass == i).toLocalIterator()], top) for i in range(passes)
    ]
    ranked = best[0]
    for more in best[1:]:
        ranked = ranked.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each row of the ``benchmark`` table best."""
    return search(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir))
