"""Suffix arrays and common prefixes of integer sequences, in numpy.

Several texts are sorted at once by joining them with separators: give each
text's end a code that occurs nowhere else, and no match can run past it.
"""

from __future__ import annotations

import numpy as np

#: Below this many open pairs, each is extended by slices instead of step by step.
_FEW = 48


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``codes`` and its inverse, by Larsson-Sadakane refinement.

    Suffixes are first grouped by one symbol. Each round sorts only the groups
    that are still undecided, by the rank of what follows, which doubles the
    compared length. The last code must occur once.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    undecided = _regroup(codes[order], order, np.arange(n), rank)
    length = 1
    while len(undecided):
        key = rank[undecided] * n + rank[undecided + length]
        by_key = np.argsort(key, kind="stable")
        moved, key = undecided[by_key], key[by_key]
        heads = rank[moved]
        new_group = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
        within = np.arange(len(moved)) - np.repeat(new_group, np.diff(np.r_[new_group, len(moved)]))
        slots = heads + within
        order[slots] = moved
        undecided = _regroup(key, moved, slots, rank)
        length *= 2
    return order, rank


def _regroup(keys: np.ndarray, members: np.ndarray, slots: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Rank sorted ``members`` by the first slot of their key; return those that share a key."""
    starts = np.r_[True, keys[1:] != keys[:-1]]
    first = np.flatnonzero(starts)
    sizes = np.diff(np.r_[first, len(keys)])
    rank[members] = np.repeat(slots[first], sizes)
    return members[np.repeat(sizes > 1, sizes)]


def common_prefixes(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one sorted before it, by start position.

    Kasai's rule: the suffix d positions further on shares at least d symbols
    less. It is applied to all positions of one stride at once, from wide
    strides to stride 1, so no match is read again from its beginning.
    """
    n = len(codes)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    _extend(codes, np.zeros(1, dtype=np.int64), before, shared)
    stride = 1 << max(0, (n - 1).bit_length() - 1)
    while stride and n > 1:
        positions = np.arange(stride, n, 2 * stride)
        shared[positions] = np.maximum(shared[positions - stride] - stride, 0)
        _extend(codes, positions, before, shared)
        stride //= 2
    return shared


def _extend(codes: np.ndarray, positions: np.ndarray, before: np.ndarray, shared: np.ndarray) -> None:
    """Lengthen ``shared`` at ``positions`` until the symbols differ."""
    positions = positions[before[positions] >= 0]
    here, there = positions + shared[positions], before[positions] + shared[positions]
    while len(positions) > _FEW:
        same = codes[here] == codes[there]
        positions, here, there = positions[same], here[same] + 1, there[same] + 1
        shared[positions] += 1
    for position, a, b in zip(positions.tolist(), here.tolist(), there.tolist()):
        size = 16
        while True:
            left, right = codes[a:a + size], codes[b:b + size]
            stop = min(len(left), len(right))
            differs = np.flatnonzero(left[:stop] != right[:stop])
            step = int(differs[0]) if len(differs) else stop
            shared[position] += step
            if len(differs) or not stop:
                break
            a, b, size = a + step, b + step, size * 2
