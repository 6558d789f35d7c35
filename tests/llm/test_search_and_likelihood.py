"""Ranked search and document likelihoods against brute-force versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnkit.llm import likelihood, ranked_search
from churnkit.llm.textarrays import blocks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts():
    draw = random.Random(9)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "世界", "W1", "a-b", "_x_"]
    made = [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "--", "z" * 50_000, "w0 " * 30_000, *made, *made[:20]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"kept {i}", t, i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "item_id string, text string, doc_id long").repartition(3)


@pytest.mark.parametrize("mask_bits, terms_at_once", [(32, 1_000_000), (3, 1_000_000), (32, 20)])
def test_search_equals_brute_force(spark, docs, monkeypatch, mask_bits, terms_at_once):
    monkeypatch.setattr(ranked_search, "_MASK_BITS", mask_bits)
    monkeypatch.setattr(ranked_search, "_TERMS_AT_ONCE", terms_at_once)
    items = [(1, "w1 W2 w2 w39"), (2, "é"), (3, "É 世界 x"), (4, None), (5, "nothing-here"), (6, " ".join(f"w{i}" for i in range(40))), (7, "a"), (7, "b")]
    terms = {i: Counter(TERM.findall((t or "").translate(FOLD))) for i, t in enumerate(texts())}
    n_docs, all_terms = sum(map(bool, terms.values())), sum(c.total() for c in terms.values())
    held_by = Counter(t for c in terms.values() for t in c)
    expected = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(FOLD))}
        scores = []
        for doc_id, own in terms.items():
            length = 10 + 90 * own.total() * n_docs // all_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t in asked if own[t])
            scores += [(-score, doc_id)] if score > 0 else []
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_of_nothing(spark, docs):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    assert ranked_search.search(docs, none).count() == 0
    assert ranked_search.search(none, spark.createDataFrame([(1, "w1")], "item_id long, text string")).count() == 0


PIECES = ["▁", "a", "b", "é", "ab", "▁a", "ba", "aba", "▁ab", "é世"]


def all_ways(text, weights):
    """Every way to put ``text`` together, with its weight and the pieces used."""
    if not text:
        yield 0.0, []
        return
    for i, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ((w + weights.pieces[i], [i, *used]) for w, used in all_ways(text[len(piece):], weights))
    spelled = sum(weights.spelled[b] for b in text[0].encode())
    yield from ((w + spelled, used) for w, used in all_ways(text[1:], weights))


def test_lattice_sums_over_all_ways():
    draw = np.random.default_rng(1)
    weights = likelihood.Weights.of_counts(draw.random(len(PIECES)) + 0.1, draw.random(256) + 0.01, 0.5)
    words = ["", "a", "ab", "aba", "ababab", "é世x", "世", "bab😀a"]
    (block,) = blocks(pa.array(["▁" + w for w in words]))
    lattice = likelihood.Lattice(block, likelihood.Pieces(PIECES))
    ways = [list(all_ways("▁" + w, weights)) for w in words]
    sums = [math.log(sum(math.exp(weight) for weight, _ in own)) for own in ways]
    assert lattice.log_likelihoods(weights) == pytest.approx(sums)
    uses = np.zeros(len(PIECES))
    for n, (own, total) in enumerate(zip(ways, sums), 1):
        for weight, used in own:
            np.add.at(uses, used, n * math.exp(weight - total))
    assert lattice.expected(weights, np.arange(1, len(words) + 1), len(PIECES))[0] == pytest.approx(uses)


@pytest.mark.parametrize("one_in", [100_000, 30])
def test_scores_of_documents(docs, piece_vocabulary, monkeypatch, one_in):
    monkeypatch.setattr(likelihood, "_FREQUENT_ONE_IN", one_in)
    found = {r.doc_id: r for r in likelihood.score_documents(docs, F.col("doc_id") % 2 == 0, piece_vocabulary).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(FOLD)), "\n"] for i, t in enumerate(texts())}
    counts = Counter(t for i, own in tokens.items() if i % 2 == 0 for t in own)
    assert found.keys() == tokens.keys()
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert found[i].base_score == pytest.approx(base)
    assert found[0].score == found[1].score and found[2].score == found[0].score
    assert all(r.score < found[0].score for i, r in found.items() if len(tokens[i]) > 1)


def test_learning_helps_on_held_out_documents(docs, piece_vocabulary):
    score = lambda rounds: likelihood.score_documents(docs, F.col("doc_id") % 2 == 0, piece_vocabulary, rounds).filter("doc_id % 2 = 1").agg(F.sum("score")).first()[0]
    assert score(2) > score(1) > score(0)


def test_likelihood_of_nothing(spark, piece_vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert likelihood.score_documents(none, F.lit(True), piece_vocabulary).count() == 0
    unlearned = likelihood.score_documents(spark.createDataFrame([(1, "a b")], none.schema), F.lit(False), piece_vocabulary).first()
    assert (unlearned.n_tokens, unlearned.n_known, unlearned.train_tokens, unlearned.base_score) == (3, 0, 0, 0.0)
