"""Fingerprint documents so that two versions tell which sentences differ, without their texts.

A text's sentences are hashed into the cells of invertible Bloom lookup
tables: each cell holds the sum of the digests that fell into it.
Subtracting two tables cancels what both versions share. What is left is
recovered by peeling: a cell with a single digest reveals it, as a digest carries its own
check sum, and taking it out of its other cells lays open the next one.

A sketch has one table for every few sentences, so the work grows with the
text and not with its square. A table is made larger until each of its digests
has a cell of its own. Where too much differs for peeling, or the tables differ
in size, the digests are therefore read from each table by itself: two sketches
always suffice. Everything is a column expression on one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A digest has 55 bits, so that sums of a table's digests fit: 35 of a hash, then a check sum of them.
_CHECK_BITS, _HASH_BITS = 20, 35
_CHECK = (1 << _CHECK_BITS) - 1
#: A table has three parts. Each digest has one cell in each, chosen by bits of its own from these on.
_PARTS = (_CHECK_BITS, _CHECK_BITS + 11, _CHECK_BITS + 22)
#: Cells in each part, all even: the first size, and those tried while a digest has no cell of its own.
WIDTHS = (4, 16, 128, 2048)
_PER_TABLE = 2


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not wherever ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _check_of(hashed: Column) -> Column:
    return F.xxhash64(hashed).bitwiseAND(F.lit(_CHECK))


def _digest(sentence: Column) -> Column:
    hashed = F.shiftrightunsigned(F.xxhash64(sentence), 64 - _HASH_BITS)
    return _let(hashed, lambda h: F.shiftleft(h, _CHECK_BITS).bitwiseOR(_check_of(h)))


def sentence_digests(text: Column) -> Column:
    """Distinct digests of the sentences and lines of a text; none for null or blank texts."""
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), r"[.!?]\s+|\n"), lambda s: F.trim(s) != "")
    return F.array_distinct(F.transform(sentences, lambda s: _digest(F.trim(s))))


def _cell_in_part(digest: Column, part: int, width: int) -> Column:
    return F.shiftrightunsigned(digest, part).bitwiseAND(F.lit(width - 1))


def _singles(cells: Column) -> Column:
    """The digests that have a cell of their own; negative if they were subtracted."""

    def is_single(cell: Column) -> Column:
        value = F.abs(cell)
        return (cell != 0) & (value.bitwiseAND(F.lit(_CHECK)) == _check_of(F.shiftrightunsigned(value, _CHECK_BITS)))

    return F.array_distinct(F.filter(cells, is_single))


def _table(digests: Column) -> Column:
    """The smallest table in which each of a few digests has a cell of its own; no cells without digests.

    If no size does, the digests themselves are the cells. Their number is then
    made odd, which tells them from a table.
    """

    def cells(width: int) -> Column:
        own = lambda bits, number: lambda total, d: total + F.when(_cell_in_part(d, bits, width) == number, d).otherwise(F.lit(0))
        part = lambda bits: F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(width - 1).cast("long")),
            lambda number: F.aggregate(digests, F.lit(0).cast("long"), own(bits, number)),
        )
        return _let(F.concat(*map(part, _PARTS)), lambda made: F.when(F.size(_singles(made)) == F.size(digests), made))

    listed = F.concat(digests, F.array_repeat(F.lit(0).cast("long"), 1 - F.size(digests) % 2))
    return F.when(F.size(digests) == 0, digests).otherwise(F.coalesce(*map(cells, WIDTHS), listed))


def _divided(digests: Column) -> Column:
    """Digests as an array of arrays with a few each.

    They are divided twice, each time into about the square root of the number
    of arrays, so that very long texts take little longer than many short ones.
    """
    own = lambda by, salt, part: lambda d: F.pmod(F.xxhash64(d, F.lit(salt)), by) == part
    divide = lambda some, by, salt: F.transform(F.sequence(F.lit(0), by - 1), lambda part: F.filter(some, own(by, salt, part)))
    side = F.greatest(F.ceil(F.sqrt(F.size(digests) / F.lit(float(_PER_TABLE)))).cast("int"), F.lit(1))
    return _let(side, lambda by: F.flatten(F.transform(divide(digests, by, 1), lambda some: divide(some, by, 2))))


def sketch(digests: Column) -> Column:
    """The sketch of a text, given its ``sentence_digests``: how many it has, and their tables.

    It can be stored and compared later. Texts with the same sentences in the
    same order have equal sketches; a text without sentences has no cells.
    """
    return F.struct(F.size(digests).alias("n_sentences"), F.transform(_divided(digests), _table).alias("tables"))


def as_text(sketched: Column) -> Column:
    """A sketch in one line: the number of sentences, then the tables with their cells in hexadecimal digits."""
    cell = lambda value: F.when(value == 0, "").otherwise(F.hex(value))
    tables = F.transform(sketched["tables"], lambda cells: F.array_join(F.transform(cells, cell), ","))
    return F.concat_ws(":", sketched["n_sentences"].cast("string"), F.array_join(tables, ";"))


def _peeled(cells: Column) -> Column:
    """The digests in the difference of two tables, negative for those of the second; null if peeling gets stuck."""

    def state(left: Column, found: Column, ended: bool) -> Column:
        return F.struct(left.alias("cells"), found.alias("found"), F.lit(ended).alias("ended"))

    def peel(now: Column, _: Column) -> Column:
        width = (F.size(now["cells"]) / len(_PARTS)).cast("int")

        def take_out(single: Column) -> Column:
            in_part = lambda bits: F.shiftrightunsigned(F.abs(single), bits).bitwiseAND((width - 1).cast("long"))
            own = F.array(*[in_part(bits) + i * width for i, bits in enumerate(_PARTS)])
            without = lambda numbers: F.transform(
                now["cells"], lambda cell, i: F.when(F.array_contains(numbers, i.cast("long")), cell - single).otherwise(cell)
            )
            return F.when(single.isNull(), state(now["cells"], now["found"], True)).otherwise(
                state(_let(own, without), F.concat(now["found"], F.array(single)), False)
            )

        return F.when(now["ended"], now).otherwise(_let(F.get(_singles(now["cells"]), F.lit(0)), take_out))

    start = state(cells, F.array().cast("array<bigint>"), False)
    return F.aggregate(
        cells, start, peel, lambda end: F.when(~F.exists(end["cells"], lambda cell: cell != 0), end["found"])
    )


def _apart(left: Column, right: Column) -> Column:
    """Digests in only one of two arrays, negative for those of the second."""
    return F.concat(F.array_except(left, right), F.transform(F.array_except(right, left), F.negative))


def differing_sentences(left: Column, right: Column) -> Column:
    """The digests of sentences that only one of two versions has, given their sketches: ``left`` and ``right``."""

    def in_table(a: Column, b: Column) -> Column:
        is_table = (F.size(a) == F.size(b)) & (F.size(a) % 2 == 0)
        peeled = F.when(is_table, _peeled(F.zip_with(a, b, lambda x, y: x - y)))
        return F.when(a == b, F.array().cast("array<bigint>")).otherwise(F.coalesce(peeled, _apart(_singles(a), _singles(b))))

    every = lambda sketched: F.flatten(F.transform(sketched["tables"], _singles))
    found = F.when(
        F.size(left["tables"]) == F.size(right["tables"]), F.flatten(F.zip_with(left["tables"], right["tables"], in_table))
    ).otherwise(_apart(every(left), every(right)))
    return _let(
        found,
        lambda signed: F.struct(
            F.filter(signed, lambda d: d > 0).alias("left"),
            F.transform(F.filter(signed, lambda d: d < 0), F.negative).alias("right"),
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Share of sentences that two versions have in common, given their sketches: from 0 to 1, and 1 if neither has any."""
    both = left["n_sentences"] + right["n_sentences"]
    share = lambda only: 1 - (F.size(only["left"]) + F.size(only["right"])) / both
    return F.when(both == 0, F.lit(1.0)).otherwise(_let(differing_sentences(left, right), share))
