"""Word shingles of a text and SetSketch registers of shingle sets.

A register holds the smallest value that one of many exponentially distributed
hash functions takes over the set, cut to a power of a base: the exponent alone
fits two bytes.  Two sets agree in a register about as often as their Jaccard
similarity says, and the registers of a union are the larger of both sides.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
REGISTERS = 128
BASE = 1.001
RATE = 20.0

_odd = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * 2 + 1
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    of fewer words is one shingle, a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    runs = np.zeros(len(words) - WORDS + 1, np.uint64)
    for i, step in enumerate(_STEPS):
        runs = (runs ^ hashes[i:i + len(runs)]) * step
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The set's registers, two bytes each; an empty set has zeros."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 512):
        np.minimum(least, (hashes[i:i + 512, None] * _odd).min(axis=0), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


_GRID = np.linspace(0.0, 1.0, 51)


def _chance(x: np.ndarray) -> np.ndarray:
    """The chance that a register tells two sets apart when a share ``x`` of their union decides it."""
    return -np.log1p(-np.clip(x, 1e-9, 1.0) * (BASE - 1) / BASE) / np.log(BASE)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of sets, row by row.

    ``a`` and ``b`` hold registers, one set a row.  How often a side has the
    larger register depends on both sizes and the similarity; of 51 evenly
    spaced similarities the one that explains all registers best is taken.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    up, down = _chance(u - (1 - u) * _GRID), _chance(1 - u - u * _GRID)
    same = np.maximum(1 - up - down, 1e-9)
    score = larger * np.log(up) + smaller * np.log(down) + (a.shape[1] - larger - smaller) * np.log(same)
    possible = np.minimum(u / (1 - u), (1 - u) / u) + 0.02
    return _GRID[np.where(possible >= _GRID, score, -np.inf).argmax(axis=1)]
