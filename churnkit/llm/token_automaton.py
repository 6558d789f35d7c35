"""Byte-pair encoding by an automaton over tokens instead of repeated merging.

The automaton's states are tokens: being in state ``t`` means that ``t`` was
the last token read. It accepts exactly the token sequences that byte-pair
merging produces. It starts with the 256 bytes, which may follow each other
freely, and takes in the merges one after the other. Merge (u, v) adds a state
for ``uv``: it is entered wherever ``u`` is and left wherever ``v`` is, and the
arc from ``u`` to ``v`` is cut. So every arc that is missing was cut by one
merge between a token on the right edge of the first state and one on the left
edge of the second, each at a time when it still stood at that edge.

A text is split into words, and each word is read byte by byte. A byte may go on
with any of several tokens that have begun, so these are followed together: a
row of the transition table stands for a set of begun tokens, each with the token
before it. For each prefix of a word exactly one last token is possible, and the
arcs decide which; its row names it. A row is made when a text first leads there,
and read from the table from then on. At the end of the word, the last tokens of
its prefixes give the whole sequence. Decoding joins the byte labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables

VOCABULARY = "byte_bpe_50k.json"
#: English contractions, letters, numbers or other signs with one space before them, or white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for texts of Latin-1 characters only, with their letters, numbers and white space written out.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r" \t-\r\x85\xa0"
_LATIN_WORDS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
#: White space after something else always starts a new word, so a text may be cut there.
_CUT = regex.compile(r"(?<=\S)(?=\s)")
_PIECE_CHARS = 1 << 20
_ROWS_AT_ONCE = 64
_NEVER = 1 << 60
_ID_BITS = 24
#: Words, arcs and rows found before are kept up to these counts, then forgotten; results don't change.
_WORDS_KEPT = 1 << 17
_ARCS_KEPT = 1 << 17
_ROWS_KEPT = 150_000
#: Where a row of the transition table keeps its last token and its begun tokens, beside the next row for each byte.
_LAST, _BEGUN = 256, 257
_NO_TOKEN = (1 << _ID_BITS) - 1


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(text: str) -> Iterator[list[str]]:
    """The words of ``text`` in lists of bounded size; joined, they give the text."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _PIECE_CHARS) if len(text) - start > _PIECE_CHARS else None
        piece = text[start:cut.start()] if cut else text[start:]
        yield (WORDS if _BEYOND_LATIN.search(piece) else _LATIN_WORDS).findall(piece)
        start += len(piece)


class TokenAutomaton:
    """The automaton of one vocabulary, with its arcs looked up through the edges of two tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = byte_alphabet()
        self.label: dict[int, bytes] = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        self.token = {label: i for i, label in self.label.items()}
        self._cut: dict[int, int] = {}
        #: For each token, the tokens that stood at its edge and the merge that covered each of them.
        self._right = {i: ((i, _NEVER),) for t, i in vocabulary.items() if len(t) == 1}
        self._left = dict(self._right)
        for time, (u, v) in enumerate(merges):
            self._take_in(time, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self._arcs: dict[int, bool] = {}
        self._sizes = {i: len(label) for i, label in self.label.items()}
        self._steps: dict[int, int] = {}
        self._ends = [-1]
        for label, i in self.token.items():
            if i in self._right:
                self._add_path(label, i)
        self._goes_on = {key >> 8 for key in self._steps}
        self._rows: dict[tuple[int, ...], dict] = {}
        self._first_row = self._row((_NO_TOKEN,), _NO_TOKEN)
        self._words: dict[str, tuple[int, ...]] = {}
        self.special = special
        self.label |= {i: t.encode() for t, i in special.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _take_in(self, time: int, u: int, v: int, merged: int) -> None:
        self._cut.setdefault(u << _ID_BITS | v, time)
        if merged not in self._right:
            self._right[merged] = ((merged, _NEVER), (v, time), *self._right[v][1:])
            self._left[merged] = ((merged, _NEVER), (u, time), *self._left[u][1:])

    def _add_path(self, label: bytes, token: int) -> None:
        """Add a token to the table of prefixes."""
        node = 0
        for byte in label:
            key = node << 8 | byte
            if key not in self._steps:
                self._steps[key] = len(self._ends)
                self._ends.append(-1)
            node = self._steps[key]
        self._ends[node] = token

    def arc(self, last: int, following: int) -> bool:
        """Whether ``following`` may come after ``last``."""
        key = last << _ID_BITS | following
        known = self._arcs.get(key)
        if known is None:
            known = self._uncut(last, following)
            if len(self._arcs) >= _ARCS_KEPT:
                self._arcs.clear()
            self._arcs[key] = known
        return known

    def _uncut(self, last: int, following: int) -> bool:
        cut = self._cut.get
        for u, u_until in self._right[last]:
            shifted = u << _ID_BITS
            for v, v_until in self._left[following]:
                # Of equal merges that overlap, the one on the left comes first.
                if cut(shifted | v, _NEVER) < u_until and cut(shifted | v) <= v_until:
                    return False
        return True

    def forget(self) -> None:
        """Drop what was kept of the texts read so far; workers live on after their task."""
        for kept in (self._words, self._arcs, self._rows):
            kept.clear()
        self._first_row = self._row((_NO_TOKEN,), _NO_TOKEN)

    def _row(self, begun: tuple[int, ...], last: int) -> dict:
        """The row for a set of begun tokens: places in the table of prefixes, each with the token before it."""
        row = self._rows.get(begun)
        if row is None:
            if len(self._rows) >= _ROWS_KEPT:
                self._rows.clear()
                self._first_row = self._row((_NO_TOKEN,), _NO_TOKEN)
            row = self._rows[begun] = {_LAST: last, _BEGUN: begun}
        return row

    def _new_transition(self, row: dict, byte: int) -> dict:
        """Follow ``byte`` from all begun tokens of ``row`` and enter the result in the table."""
        last, begun = _NO_TOKEN, []
        for state in row[_BEGUN]:
            node, before = self._steps.get(state >> _ID_BITS << 8 | byte), state & _NO_TOKEN
            if node is None:
                continue
            token = self._ends[node]
            if last == _NO_TOKEN and token >= 0 and (before == _NO_TOKEN or self.arc(before, token)):
                last = token
            if node in self._goes_on:
                begun.append(node << _ID_BITS | before)
        row[byte] = following = self._row((*begun, last), last)
        return following

    def read(self, word: bytes) -> tuple[int, ...]:
        """The tokens of one word."""
        row, sizes = self._first_row, self._sizes
        path: list[int] = []
        for byte in word:
            row = row.get(byte) or self._new_transition(row, byte)
            path.append(row[_LAST])
        out, end = [], len(path)
        while end:
            out.append(token := path[end - 1])
            end -= sizes[token]
        return tuple(out[::-1])

    def encode(self, text: str) -> Iterator[tuple[int, ...]]:
        """Token ids of ``text``, word by word; special tokens written out in the text count as such."""
        known = self._words
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                yield (self.special[part],)
                continue
            for words in split_words(part):
                found = list(map(known.get, words))
                if None in found:
                    if len(known) >= _WORDS_KEPT:
                        known.clear()
                    for i, word in enumerate(words):
                        if found[i] is None:
                            found[i] = known.get(word) or known.setdefault(word, self.read(word.encode()))
                yield from found

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.label.__getitem__, ids)).decode("utf-8", "replace")


def load_automaton(content: bytes) -> TokenAutomaton:
    """Compile the automaton of a byte-level vocabulary file (JSON with vocab and merges)."""
    described = json.loads(content)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in described["model"]["merges"]]
    special = {t["content"]: t["id"] for t in described.get("added_tokens") or []}
    vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
    return TokenAutomaton(vocabulary, merges, special)


_compiled: dict[int, TokenAutomaton] = {}


def _automaton(content: Broadcast) -> TokenAutomaton:
    """The automaton of a broadcast vocabulary file, compiled once in each Python worker."""
    key = hash(content.value)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = load_automaton(content.value)
    return _compiled[key]


def _vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """The vocabulary file (a few MB, whatever the corpus) for all tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _map_column(
    df: DataFrame, source: str, target: str, kind: str, arrow: pa.DataType, change: Callable[[object], object], finish: Callable[[], None]
) -> DataFrame:
    """Replace column ``source`` by ``target``, made by ``change`` a few rows at a time; ``finish`` ends a task."""
    others = [c for c in df.columns if c not in (source, target)]
    schema = tables.with_field(df.select(others).schema, target, kind)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                new = pa.array([change(value) for value in part.column(len(others))], arrow)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(others)], new], names=schema.names)
        finish()

    return df.select(*others, source).mapInArrow(changed, schema)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of ``text``; null and empty texts have no ids.

    ``path`` names the vocabulary file; by default it is looked up in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    content = _vocabulary(docs.sparkSession, path)

    def ids(text: pa.Scalar) -> np.ndarray:
        words = _automaton(content).encode(text.as_py() or "")
        return np.fromiter(chain.from_iterable(words), np.int32)

    return _map_column(docs, "text", "token_ids", "array<int>", pa.list_(pa.int32()), ids, lambda: _automaton(content).forget())


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` with ``text`` in place of ``token_ids``; null ids give an empty text."""
    content = _vocabulary(tokens.sparkSession, path)

    def text(ids: pa.ListScalar) -> str:
        return _automaton(content).decode(ids.values.to_pylist() if ids.is_valid else [])

    return _map_column(tokens, "token_ids", "text", "string", pa.string(), text, lambda: None)


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document.

    Two runs with equal digests produced the same tokens, and a decoded digest
    equal to that of the text proves the round trip.
    """
    content = _vocabulary(spark, path)
    digest = lambda text: sha256(text.encode()).hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(content)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = list(chain.from_iterable(automaton.encode(text.as_py() or "")))
                rows.append((len(ids), digest(",".join(map(str, ids))), digest(automaton.decode(ids))))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)
        automaton.forget()

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    docs = tables.documents(spark, data_dir).select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
