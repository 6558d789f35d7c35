"""How probable a language model finds each document, whatever way its words are split.

The model draws pieces of a subword vocabulary one by one, independently, until it
draws the end. A word can be put together from pieces in many ways, and its
probability is the sum over all of them: a forward recursion over the positions in
the word adds them up without listing them. Pieces never cross a space, so a
document's probability is the product over its words.

1. One pass over the texts counts the distinct words, of all documents and of those
   to learn from. Later steps work on distinct words, however often they occur.
2. The vocabulary gives the pieces and a first weight for each. The expected number
   of times that the counted words use a piece gives its new weight; this is repeated.
3. Each distinct word is scored once. Frequent words are few, so they are sent to
   every task; the others are joined to the documents that hold them.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables
from churnkit.llm.textarrays import BYTE_CODES, FOLDED_CODES, Block, SpanHash, blocks, mix, word_spans

VOCABULARY = "piece_bpe_32k.model"
ROUNDS = 3
#: Added to the expected count of every piece, so none becomes impossible.
_LEAST_COUNT = 0.1
_SPACE = "▁"
_LONGEST_PIECE = 32
_LATTICE_BYTES = 1 << 17
#: A word is frequent if it makes up more than one in so many words; there can't be more of them than this.
_FREQUENT_ONE_IN = 100_000
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def _hashes(texts: pa.Array, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    found = [SpanHash(b.data, codes)(b.bounds[:-1], b.bounds[1:]) for b in blocks(texts)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class Pieces:
    """The pieces of a vocabulary, found by the hashes of their beginnings."""

    def __init__(self, pieces: list[str]):
        number = {piece: i for i, piece in enumerate(pieces)}
        beginnings = sorted({piece[:size] for piece in pieces for size in range(1, len(piece) + 1)})
        hashes = _hashes(pa.array(beginnings, pa.string()))
        order = np.argsort(hashes)
        self.size = len(pieces)
        self.beginnings = hashes[order]
        #: The piece that is equal to each beginning, or -1.
        self.piece = np.array([number.get(b, -1) for b in beginnings], np.int64)[order]


@dataclass(frozen=True)
class Weights:
    """Natural logarithms of the probabilities of each piece, of each byte and of the end."""

    pieces: np.ndarray
    spelled: np.ndarray
    end: float

    @classmethod
    def of_counts(cls, pieces: np.ndarray, spelled: np.ndarray, end: float) -> Weights:
        total = pieces.sum() + spelled.sum() + end
        return cls(np.log(pieces / total), np.log(spelled / total), math.log(end / total))


class Lattice:
    """All ways to put together each word of a block from pieces.

    A word with n characters has n + 1 places. An edge leads from one place to a
    later one, over a piece. Every character can also be spelled byte by byte,
    which is an edge too. Edges of all words are handled side by side, by the
    distance of their places from the beginning of the word.
    """

    def __init__(self, words: Block, pieces: Pieces):
        data, n_words = words.data, len(words)
        begin = np.flatnonzero(data & 0xC0 != 0x80)
        first = np.searchsorted(begin, words.bounds)
        word = np.repeat(np.arange(n_words), np.diff(first))
        self.data, self.begin = data, begin
        self.first_place, self.last_place = first[:-1] + np.arange(n_words), first[1:] + np.arange(n_words)
        edge_of = np.r_[begin, len(data)]
        hashes = SpanHash(data)
        alive = np.arange(len(begin))
        starts, sizes, found = [alive], [np.ones(len(begin), np.int64)], [np.full(len(begin), -1)]
        for size in range(1, _LONGEST_PIECE + 1):
            alive = alive[alive + size <= first[word[alive] + 1]]
            own = hashes(begin[alive], edge_of[alive + size])
            place = np.minimum(np.searchsorted(pieces.beginnings, own), len(pieces.beginnings) - 1)
            goes_on = pieces.beginnings[place] == own
            alive, piece = alive[goes_on], pieces.piece[place[goes_on]]
            if not len(alive):
                break
            starts.append(alive[piece >= 0])
            sizes.append(np.full(len(starts[-1]), size))
            found.append(piece[piece >= 0])
        start, size, self.piece = map(np.concatenate, (starts, sizes, found))
        self.start, self.end = start + word[start], start + word[start] + size
        self.depth = start - first[word[start]]
        self.size = size
        self.n_places = len(begin) + n_words

    def edge_weights(self, weights: Weights) -> np.ndarray:
        spelled = np.add.reduceat(weights.spelled[self.data], self.begin) if len(self.begin) else np.zeros(0)
        return np.concatenate([spelled, weights.pieces[self.piece[len(self.begin):]]])

    def _summed(self, weight: np.ndarray, to: np.ndarray, source: np.ndarray, depth: np.ndarray, known: np.ndarray) -> np.ndarray:
        """For each place, the logarithm of the sum over all ways there; ``known`` are the places to begin with."""
        total = np.full(self.n_places, -np.inf)
        total[known] = 0.0
        order = np.lexsort((to, depth))
        to, source, weight, depth = to[order], source[order], weight[order], depth[order]
        new = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
        steps = np.flatnonzero(np.r_[True, np.diff(depth[new]) != 0])
        bounds = np.r_[new, len(to)]
        for a, b in zip(steps.tolist(), [*steps[1:].tolist(), len(new)]):
            part = slice(bounds[a], bounds[b])
            total[to[new[a:b]]] = np.logaddexp.reduceat(total[source[part]] + weight[part], new[a:b] - bounds[a])
        return total

    def forward(self, weight: np.ndarray) -> np.ndarray:
        return self._summed(weight, self.end, self.start, self.depth + self.size, self.first_place)

    def log_likelihoods(self, weights: Weights) -> np.ndarray:
        """The natural logarithm of each word's probability, over all ways to put it together."""
        return self.forward(self.edge_weights(weights))[self.last_place]

    def expected(self, weights: Weights, counts: np.ndarray, n_pieces: int) -> tuple[np.ndarray, np.ndarray]:
        """How often the words use each piece and each spelled byte on average, if they occur ``counts`` times."""
        weight = self.edge_weights(weights)
        ahead = self.forward(weight)
        back = self._summed(weight, self.start, self.end, -self.depth, self.last_place)
        word = np.searchsorted(self.first_place, self.start, "right") - 1
        uses = np.exp(ahead[self.start] + weight + back[self.end] - ahead[self.last_place[word]]) * counts[word]
        n = len(self.begin)
        spelled = np.repeat(uses[:n], np.diff(np.r_[self.begin, len(self.data)]))
        return np.bincount(self.piece[n:], uses[n:], n_pieces), np.bincount(self.data, spelled, 256)


def load_pieces(path: str) -> tuple[Pieces, Weights]:
    """The pieces of a vocabulary file and their weights by its scores.

    Scores that are logarithms of probabilities are taken as they are. Other files
    score pieces by their place, -1, -2 and so on; the n-th then weighs 1 / n, as
    word frequencies do. Bytes and the end weigh as much as the rarest piece.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))]
    scores = {file.id_to_piece(i): file.get_score(i) for i in ids}
    usable = {p: s for p, s in scores.items() if len(p) <= _LONGEST_PIECE and _SPACE not in p[1:]}
    score = np.array(list(usable.values()))
    weights = 1 / (1 - score) if (score == np.round(score)).all() else np.exp(score)
    return Pieces(list(usable)), Weights.of_counts(weights, np.full(256, weights.min()), weights.min())


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], list[bytes]]]:
    """For each word of a block its row and hash, and a function that gives words by their places; A-Z read as a-z."""
    starts, ends, first = word_spans(block)
    rows = np.repeat(np.arange(len(block)), np.diff(first))
    folded = _FOLDED[block.data].tobytes()

    def spelled(places: np.ndarray) -> list[bytes]:
        return [folded[s:e] for s, e in zip(starts[places].tolist(), ends[places].tolist())]

    return rows, SpanHash(block.data, FOLDED_CODES)(starts, ends), spelled


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """word, n (occurrences in all ``docs``) and n_learned (in those where ``learn`` holds)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                rows, hashes, spelled = _words(block)
                _, place, word = np.unique(hashes, return_index=True, return_inverse=True)
                own = np.bincount(word, learned[block.first + rows].astype(float), len(place))
                columns = [pa.array(spelled(place), pa.binary()).cast(pa.string())]
                columns += [pa.array(x.astype(np.int64)) for x in (np.bincount(word, minlength=len(place)), own)]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "n_learned"])

    parts = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(counted, "word string, n long, n_learned long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned"))


def _trained(words: DataFrame, pieces: Broadcast, weights: Weights, n_docs: int) -> Weights:
    """The weights that the learned words of ``words`` lead to, and ``n_docs`` ends."""
    n = len(weights.pieces)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(n + 256)
        for batch in batches:
            counts = batch.column(1).to_numpy()
            for block in blocks(batch.column(0), _LATTICE_BYTES):
                own = counts[block.first:block.first + len(block)]
                uses += np.concatenate(Lattice(block, pieces.value).expected(weights, own, n))
        found = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses[found])], names=["piece", "uses"])

    learned = words.filter("n_learned > 0").select(F.concat(F.lit(_SPACE), "word"), "n_learned")
    # One row for each piece and byte at most.
    found = learned.mapInArrow(used, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.full(n + 256, _LEAST_COUNT)
    uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
    return Weights.of_counts(uses[:n], uses[n:], n_docs + _LEAST_COUNT)


def _scored_words(words: DataFrame, pieces: Broadcast, weights: Weights) -> DataFrame:
    """word, n, n_learned and log_likelihood (base 10)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Lattice(b, pieces.value).log_likelihoods(weights) / math.log(10) for b in blocks(batch.column(3), _LATTICE_BYTES)]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate(found))], names=[*batch.schema.names[:3], "log_likelihood"])

    spelled = words.select("word", "n", "n_learned", F.concat(F.lit(_SPACE), "word").alias("spelled"))
    return tables.stored(spelled.mapInArrow(scored, "word string, n long, n_learned long, log_likelihood double"))


def _sums(docs: DataFrame, words: DataFrame, n_words: int) -> DataFrame:
    """doc_id, n_words, n_known, log_counts and log_likelihood, summed over the words of each document."""
    is_frequent = F.col("n") * _FREQUENT_ONE_IN > n_words
    value = words.select("word", (F.col("n_learned") > 0).cast("double").alias("known"), F.log10(F.col("n_learned") + 1).alias("log_count"), "log_likelihood", is_frequent.alias("frequent"))
    frequent = value.filter("frequent").drop("frequent").toArrow()
    hashes = _hashes(frequent["word"].combine_chunks(), FOLDED_CODES) if len(frequent) else np.zeros(1, np.uint64)
    order = np.argsort(hashes)
    values = np.array([frequent[c].to_numpy() for c in frequent.column_names[1:]]).reshape(3, -1)
    values = values[:, order] if values.size else np.zeros((3, 1))
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], values))
    schema = "doc_id long, n_words long, n_known double, log_counts double, log_likelihood double, words array<string>, counts array<long>"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, hashes, spelled = _words(block)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                is_known = known[place] == hashes
                own = [np.bincount(rows[is_known], v[place[is_known]], len(block)).astype(float) for v in values]
                rare = np.flatnonzero(~is_known)
                # One key for each word of a document; words of a document lie together in the result.
                _, first, count = np.unique(mix(hashes[rare]) ^ mix(rows[rare].astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
                in_order = np.argsort(first)
                first, count = rare[first[in_order]], count[in_order]
                offsets = pa.array(np.searchsorted(rows[first], np.arange(len(block) + 1)), pa.int32())
                lists = [pa.array(spelled(first), pa.binary()).cast(pa.string()), pa.array(count, pa.int64())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(np.bincount(rows, minlength=len(block))), *map(pa.array, own),
                    *(pa.ListArray.from_arrays(offsets, x) for x in lists),
                ], names=["doc_id", "n_words", "n_known", "log_counts", "log_likelihood", "words", "counts"])

    parts = tables.stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(summed, schema))
    rare = parts.select("doc_id", F.explode(F.arrays_zip("words", "counts")).alias("own")).select("doc_id", "own.*")
    joined = rare.withColumnRenamed("words", "word").join(value.filter("not frequent"), "word")
    sums = ["n_known", "log_counts", "log_likelihood"]
    more = joined.select(
        "doc_id", F.lit(0).cast("long").alias("n_words"),
        *((F.col("counts") * F.col(c)).alias(s) for c, s in zip(("known", "log_count", "log_likelihood"), sums)),
    )
    both = parts.select(more.columns).union(more)
    return both.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_words", *sums)))


def score_documents(docs: DataFrame, learn: Column, path: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """The probability of each row of ``docs`` (distinct doc_id, text) under a model learned from those where ``learn`` holds.

    Returns doc_id; n_tokens, the words and one end; n_known, those of them that
    occur in the learned documents; train_tokens, the size of these; base_score, by
    counts of whole words with one added to each; and score, by pieces. Both are
    logarithms to base 10. A-Z read as a-z, and white space only separates words.
    Null and empty texts have an end and no words. If nothing is learned, the
    weights of the vocabulary stay. ``path`` names the vocabulary file; by default
    it is looked up in the folder that the environment variable TOKENIZER_DIR names.
    """
    words = tables.stored(count_words(docs, learn))
    n_docs = docs.filter(learn).count()
    n, n_learned, n_distinct = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0)), F.count_if(F.col("n_learned") > 0)
    ).first()
    pieces, weights = load_pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = docs.sparkSession.sparkContext.broadcast(pieces)
    for _ in range(rounds if n_learned else 0):
        weights = _trained(words, pieces, weights, n_docs)
    train_tokens, all_distinct = n_learned + n_docs, n_distinct + (n_docs > 0)
    n_tokens = F.col("n_words") + 1
    base = F.col("log_counts") + math.log10(n_docs + 1) - n_tokens * math.log10(train_tokens + all_distinct + 1)
    return _sums(docs, _scored_words(words, pieces, weights), n).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.round("n_known").cast("long") + int(n_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("log_likelihood") + weights.end / math.log(10)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """One document in seven, drawn by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_likelihoods(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scores of all documents by a model of those that aren't held out."""
    scored = score_documents(tables.documents(spark, data_dir), ~held_out(F.col("doc_id")), path)
    first, *others = scored.columns
    return scored.select(first, held_out(F.col("doc_id")).alias("held_out"), *others)
