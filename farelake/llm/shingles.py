"""Hashed word shingles of many texts at once, and their min-max signatures.

Words are runs of bytes other than space and ``\\x09-\\x0D``, with A-Z in lower
case.  A word's hash is a polynomial over random per-byte codes, taken from one
running sum over the block, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240607)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
CODES = _odd(256)
CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]
BASE = int(_odd(1)[0])
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PLACES = _odd(64)
PIECE = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a block, and where each text's words begin."""
    word = ~BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    inside = np.concatenate(([False], word, [False]))
    starts = np.flatnonzero(word & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(word & (edge[1:] | ~inside[2:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        size = int(ends[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(CODES[data[low:low + size]] * _powers(BASE, size), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[b] - sums[a]) * _powers(BASE_INVERSE, size)[a]
        i = j
    return mixed(hashes), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and where each set begins.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has an empty set.
    """
    words, first = word_hashes(data, bounds)
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    left = np.repeat(first[1:], made) - at
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += np.where(left > k, padded[at + k], np.uint64(k + 1)) * PLACES[k]
    hashes = mixed(total)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[begin[:-1][made > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return hashes[fresh], kept[begin]


def min_max_signatures(hashes: np.ndarray, begin: np.ndarray, permutations: int) -> np.ndarray:
    """Minimum and maximum of each non-empty set under every permutation.

    Row ``i`` belongs to set ``i``; columns alternate between the minimum and the
    maximum of one permutation, so each hash evaluation gives two samples.
    """
    full = np.flatnonzero(np.diff(begin))
    out = np.zeros((len(begin) - 1, 2 * permutations), np.uint32)
    if not len(full):
        return out
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    at = begin[full]
    random = np.random.default_rng(7)
    scales = random.integers(0, 1 << 31, permutations, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, permutations, np.uint32)
    for p in range(permutations):
        moved = keys * scales[p] + shifts[p]
        out[full, 2 * p] = np.minimum.reduceat(moved, at)
        out[full, 2 * p + 1] = np.maximum.reduceat(moved, at)
    return out
