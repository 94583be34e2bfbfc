"""Minimal perfect hashing of 64-bit keys, by levels of bit arrays.

Each level hashes the keys still unplaced into an array of two bits' room a key.
Keys that meet no other there are placed; the rest go on to the next level.  A key's
number is the count of set bits before its own, so n keys get the numbers 0 to
n - 1 and the table behind them has no gaps (Limasset et al., 2017).
"""

from __future__ import annotations

import numpy as np

ROOM = 2.0  # bits of a level for each key that reaches it


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of int64 keys (the splitmix64 finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and their joined bits for distinct ``keys``."""
    sizes, levels = [], []
    while len(keys):
        size = int(len(keys) * ROOM) + 1
        at = (mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def number(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Numbers of ``keys``.

    A key that ``build`` did not see gets -1 or some key's number, so callers
    compare a stored fingerprint.
    """
    ranks = np.cumsum(bits) - 1
    found = np.full(len(keys), -1, np.int64)
    start = 0
    for level, size in enumerate(sizes):
        open_keys = np.flatnonzero(found < 0)
        at = start + (mix(keys[open_keys], level) % np.uint64(size)).astype(np.int64)
        hit = bits[at]
        found[open_keys[hit]] = ranks[at[hit]]
        start += size
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 further hash bits of each key, to tell strangers from members."""
    return (mix(keys, 1_000_003) >> np.uint64(32)).astype("<u4")
