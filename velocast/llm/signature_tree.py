"""Similarity self-join of shingle sets by a signature tree.

Each leaf holds a bitmap of one set's hashed shingles. A node above holds the
OR of its children's bitmaps and the range of their set sizes. These bound the
overlap of any two sets below two nodes, so a traversal of node pairs skips
those whose sets cannot be similar, and those already known to be connected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
SMALLEST_BITMAP, LARGEST_BITMAP = 512, 65536
#: Node pairs compared at a time.
PAIRS = 8192


@dataclass
class Level:
    """Nodes of one height: bitmaps, smallest and largest set, and the most
    shingles of a set that share a bit with others of that set."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spare: np.ndarray


def build_levels(sets: list[np.ndarray]) -> list[Level]:
    sizes = np.array([len(s) for s in sets])
    width = SMALLEST_BITMAP
    while width < min(4 * sizes.max(), LARGEST_BITMAP):
        width *= 2
    rows = np.zeros((len(sets), width // 64), np.uint64)
    for row, s in zip(rows, sets):
        flags = np.zeros(width, bool)
        flags[s & np.uint64(width - 1)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    levels = [Level(rows, sizes, sizes, sizes - np.bitwise_count(rows).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        first = np.arange(0, len(below.low), FAN_OUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, first), np.minimum.reduceat(below.low, first),
                            np.maximum.reduceat(below.high, first), np.maximum.reduceat(below.spare, first)))
    return levels


def can_be_similar(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes ``a`` and ``b`` can reach the similarity: their
    largest possible overlap against the least that their sizes demand."""
    common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(common + np.minimum(level.spare[a], level.spare[b]),
                         np.minimum(level.high[a], level.high[b]))
    return (100 + percent) * overlap >= percent * (level.low[a] + level.low[b])


def are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Exact test: Jaccard similarity of at least ``percent`` hundredths."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def connect(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest group that each set's group is linked to, directly or through
    others. ``groups`` are the known groups of the sets; two groups are linked
    if any two of their sets are similar."""
    order = np.argsort([s[0] for s in sets], kind="stable")  # similar sets mostly share their smallest hash
    sets = [sets[i] for i in order]
    label = groups[order].copy()

    def test(i: int, j: int) -> None:
        if label[i] != label[j] and are_similar(sets[i], sets[j], percent):
            low, high = sorted((label[i], label[j]))
            label[label == high] = low

    for i in range(len(sets) - 1):  # neighbours first: most of a large group is connected at once
        test(i, i + 1)
    if (label != label[0]).any() and len(sets) > 2:
        levels = build_levels(sets)
        firsts = [np.arange(0, len(sets), FAN_OUT ** height) for height in range(len(levels))]
        waiting = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while waiting:
            height, a, b = waiting.pop()
            low, high = (f.reduceat(label, firsts[height]) for f in (np.minimum, np.maximum))
            apart = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))
            a, b = a[apart], b[apart]
            possible = can_be_similar(levels[height], a, b, percent)
            a, b = a[possible], b[possible]
            if height == 0:
                for i, j in zip(a.tolist(), b.tolist()):
                    test(i, j)
                continue
            step = np.arange(FAN_OUT)
            left = (a[:, None, None] * FAN_OUT + step[:, None] + 0 * step).ravel()
            right = (b[:, None, None] * FAN_OUT + 0 * step[:, None] + step).ravel()
            count = len(levels[height - 1].low)
            # Below a node paired with itself, each pair of children counts once.
            real = (left < count) & (right < count) & (left <= right if height > 1 else left < right)
            left, right = left[real], right[real]
            waiting += [(height - 1, left[i:i + PAIRS], right[i:i + PAIRS]) for i in range(0, len(left), PAIRS)]
    out = np.empty_like(label)
    out[order] = label
    return out
