"""Find e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

Plainly written identifiers are found in the text as it is. Then a transducer
rewrites the disguises - look-alike letters, spelled-out digits, "at" and "dot"
in words - into plain characters and notes which part of the source each part
of its output came from. What the same detectors find in the rewritten text is
mapped back to the source and added.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letter after them, in pairs.
_LOOK_ALIKES = "аaеeоoрpсcуyхxіiјjѕsԁdһhոnАAВBЕEКKМMНHОOРPСCТTХXοoαaνvΑAΒBΕEΗHΙIΚKΜMΝNΟOΡPΤTΧXΥYΖZ"
#: Full-width forms lie at a fixed distance from ASCII.
_PLAIN = {ord(a): b for a, b in zip(_LOOK_ALIKES[::2], _LOOK_ALIKES[1::2])} | {c + 0xFEE0: chr(c) for c in range(33, 127)}
_DISGUISED = re.compile("[" + "".join(map(chr, _PLAIN)) + "]")

_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_A_DIGIT = r"(?:\b(?:" + "|".join(_DIGIT_WORDS) + r")\b|[0-9])"
#: Written in words, "at" and "dot" only make an address before one of these, not in "look at this dot".
#: Country codes that are common English words, such as "in" and "no", are left out.
_ENDINGS = "|".join((
    "com org net edu gov info int mil biz dev xyz mobi coop aero ac ae af ag ai al ao aq ar at au aw az ba bb bd bf bg bh bi "
    "bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg es et eu fi "
    "fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hn hr ht hu ie il io iq ir it je jm jo jp ke kg "
    "kh ki km kn kp kr kw ky kz lb lc li lk lr ls lt lu lv ly mc md mg mh mk ml mn mp mq mr ms mt mu mv mw mx mz nc ne nf ng "
    "ni nl np nr nu nz pe pf pg ph pk pl pn pr ps pt pw py qa ro rs ru rw sa sb sc sd se sg si sk sl sm sn sr st su sv sx sy "
    "sz tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws yt za zm zw"
).split())
#: One of these stands between spaces or hyphens, or ends in a bracket, in every spelled-out identifier.
_SPELLED_WORDS = frozenset([*_DIGIT_WORDS, "dot"])
_BRACKETED = [word + bracket for word in ("at", "dot") for bracket in "])}>"] + ["at " + b for b in "])}>"]
_SPELLED = re.compile(
    rf"(?P<digit>\b(?:{'|'.join(_DIGIT_WORDS)})\b)(?:[ -]{{1,2}}(?={_A_DIGIT}))?"
    rf"|(?P<plus>\bplus {{1,2}}(?={_A_DIGIT}))"
    r"|(?P<at> {0,2}[\[({<] {0,2}at {0,2}[\])}>] {0,2}"
    rf"|(?<=[a-z0-9]) at (?=(?:[a-z0-9-]{{1,63}} dot ){{1,4}}(?:{_ENDINGS})\b))"
    r"|(?P<dot> {0,2}[\[({<] {0,2}dot {0,2}[\])}>] {0,2}|(?<=[a-z0-9]) dot (?=[a-z0-9]))",
    re.IGNORECASE,
)


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers in ``text`` as it stands; of each kind leftmost first, without overlaps."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if first := _DIGIT.search(text):
        at = first.start()
        for m in _IP.finditer(text, at):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, at):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, max(at - 1, 0)):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """``text`` in plain characters, and where each of its parts begins there and in the source.

    Parts alternate between copied text and replacements.
    """
    if not text.isascii() and _DISGUISED.search(text):
        text = text.translate(_PLAIN)
    folded = text.lower()
    if _SPELLED_WORDS.isdisjoint(folded.replace("-", " ").split()) and not any(x in folded for x in _BRACKETED):
        return text, [0], [0]
    out, made_at, source_at = [], [0], [0]
    size = done = 0
    for m in _SPELLED.finditer(text):
        new = _DIGIT_WORDS[m["digit"].lower()] if m["digit"] else {"plus": "+", "at": "@", "dot": "."}[m.lastgroup]
        out += [text[done:m.start()], new]
        size += m.start() - done
        made_at += [size, size + len(new)]
        source_at += [m.start(), m.end()]
        size, done = size + len(new), m.end()
    out.append(text[done:])
    return "".join(out), made_at, source_at


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the plain form of ``text`` shows, and whole ones of which ``plain`` has a part."""
    changed, made_at, source_at = undisguise(text)
    if changed == text:
        return []

    def source(position: int, is_end: bool) -> int:
        part = bisect_right(made_at, position - is_end) - 1
        if part % 2:  # inside a replacement
            if not is_end:
                return source_at[part]
            stop = source_at[part + 1]
            while text[stop - 1] in " -":  # the gap before the next digit isn't part of this one
                stop -= 1
            return stop
        return source_at[part] + position - made_at[part]

    taken = [0, *(x for start, end in _union(plain) for x in (start, end))]
    added = []
    for start, kind, end in plain_spans(changed):
        start, end = source(start, False), source(end, True)
        before = bisect_right(taken, start)
        is_known = before % 2 == 0 and end <= taken[before]
        if not is_known:
            added.append((start, kind, end))
    return added


def _union(spans: list[Span]) -> list[tuple[int, int]]:
    """``spans``, sorted by start, as ranges that don't overlap."""
    ranges: list[tuple[int, int]] = []
    for start, _, end in spans:
        if ranges and start < ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
        else:
            ranges.append((start, end))
    return ranges


def _with_column(docs: DataFrame, name: str, kind: str, arrow: pa.DataType, find: Callable[[str], object]) -> DataFrame:
    """``docs`` with column ``name``, made from each whole text."""
    others = [c for c in docs.columns if c != name]
    schema = tables.with_field(docs.select(others).schema, name, kind)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array((find(text.as_py() or "") for text in batch.column(len(others))), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], new], names=schema.names)

    return docs.select(*others, F.col("text").alias("__text")).mapInArrow(found, schema)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: an array of (kind, start, end, disguised) in code points, in order.

    Ends are exclusive. Null and empty texts have none; a column of that name is replaced.
    """
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def find(text: str) -> list[dict]:
        plain = plain_spans(text)
        spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
        return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(spans)]

    kind = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"
    return _with_column(docs, "personal_data", kind, pa.list_(entry), find)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in brackets; null texts become empty."""

    def mask(text: str) -> str:
        plain = plain_spans(text)
        out, done = [], 0
        for start, kind, end in sorted(plain + disguised_spans(text, plain)):
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    masked = _with_column(docs, "__masked", "string", pa.string(), mask)
    return masked.withColumn("text", F.col("__masked")).select(docs.columns)


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain identifiers of each kind in every document, a digest of their places, and all places found."""
    found = find_personal_data(tables.documents(spark, data_dir).select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_as_text(plain), 256).alias("base_sha256"), _as_text(F.col("personal_data")).alias("spans"))
