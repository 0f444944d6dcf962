"""Hashed word shingles of many texts at once, with NumPy."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number in each text.

    Words are runs of characters other than white space (space, tab to
    carriage return), with A-Z in lower case.
    """
    encoded = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, divided by the power of its first place.
    sums = np.concatenate([[U64(0)], np.cumsum((data.astype(U64) + U64(1)) * powers(BYTE_BASE, len(data)))])
    inverse = powers(pow(BYTE_BASE, -1, 2 ** 64), len(data))
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    return hashes, counts


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width``
    words. A text with fewer words has its whole sequence as one shingle."""
    hashes, counts = word_hashes(texts)
    factors = powers(WORD_BASE, width)
    count = max(0, len(hashes) - width + 1)
    long = sum((hashes[i:i + count] * factors[i] for i in range(width)), np.zeros(count, U64))
    long = mix(long + U64(width))
    out, begin = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(long[begin:begin + n - width + 1]))
        elif n:
            out.append(mix((hashes[begin:begin + n] * factors[:n]).sum(keepdims=True, dtype=U64) + U64(n)))
        else:
            out.append(np.empty(0, U64))
        begin += n
    return out
