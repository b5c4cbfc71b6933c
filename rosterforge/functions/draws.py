"""Repeatable random draws as Column expressions.

``rand(seed)`` depends on how rows are split into partitions.  A draw here is a
hash of the seed, a purpose tag and the row's own keys, so the same inputs give
the same draw on any partitioning, on any cluster size, and after a task retry.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def draw_key(seed: int, purpose: str, *keys: Column | str | int) -> Column:
    """``xxhash64(seed, purpose, keys)``, which draws of the same purpose with more keys start from."""
    parts = [F.lit(int(seed)).cast("long"), F.lit(purpose)]
    return F.xxhash64(*parts, *[F.lit(k) if isinstance(k, int) else F.col(k) if isinstance(k, str) else k for k in keys])


def uniform(seed: int, purpose: str, *keys: Column | str | int) -> Column:
    """A draw in ``[0, 1)`` from the 53 high bits of ``xxhash64(seed, purpose, keys)``."""
    h = draw_key(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def draw_index(u: Column, n: Column | int) -> Column:
    """An index in ``[0, n)`` from a uniform draw."""
    size = F.lit(n) if isinstance(n, int) else n
    return F.least(F.floor(u * size).cast("int"), size.cast("int") - 1)


# -- the same draws in numpy, for steps that handle many rows of one group at once --

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def with_key(h: np.ndarray, key: np.ndarray | int | str) -> np.ndarray:
    """Hashes of ``draw_key`` with one more key: an array of BIGINT, one INT or a text of up to three letters."""
    if isinstance(key, str):
        h = h + _P5 + np.uint64(len(key))
        for byte in key.encode("ascii"):
            h = _turn(h ^ (np.array([byte], np.uint64) * _P5), 11) * _P1
    elif isinstance(key, int):
        h = _turn((h + _P5 + np.uint64(4)) ^ (np.array([key], np.uint64) * _P1), 23) * _P2 + _P3
    else:
        h = _turn((h + _P5 + np.uint64(8)) ^ (_turn(key.astype(np.uint64) * _P2, 31) * _P1), 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def uniforms(h: np.ndarray) -> np.ndarray:
    """The draws in ``[0, 1)`` that belong to hashes, as ``uniform`` makes them."""
    return (h >> np.uint64(11)) / _TWO_53


def draw_indices(h: np.ndarray, n: int) -> np.ndarray:
    """An index in ``[0, n)`` for each hash."""
    return np.minimum((uniforms(h) * n).astype(np.int64), n - 1)
