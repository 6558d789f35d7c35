"""Whole columns of text as numpy arrays: words, lines and hashes without a loop.

An Arrow string column is one UTF-8 buffer with offsets. The functions here
work on that buffer directly, a block of rows at a time, so a task's memory is
bounded by a block (or by its single longest text) and not by its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WHITE_SPACE)] = True
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same codes with A-Z read as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


@dataclass
class Block:
    """Consecutive rows of a batch; row i's text is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of about ``block_bytes``; null reads as empty."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Block(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... size - 1 modulo 2**64."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


class SpanHash:
    """Position-independent 64-bit hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * powers(_BASE, max(len(data), 1))[:len(data)], out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def word_spans(block: Block, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and for each row the index of its first word.

    Words are runs of bytes other than ``separators`` (ASCII white space); they never
    run over the end of a row. The last array has one entry more than rows.
    """
    inside = ~separators[block.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = block.bounds[:-1][block.bounds[:-1] < len(block.data)]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = block.bounds[1:][block.bounds[1:] > 0] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)
