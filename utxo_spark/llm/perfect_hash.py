"""Minimal perfect hashing of 64-bit keys: n different keys get the numbers 0 to n - 1.

Keys are thrown into a row of places somewhat longer than their number. Those
alone in a place keep it; the others are thrown again into a shorter row, until
none is left (Limasset, Rizk, Chikhi and Peterlongo, "Fast and Scalable Minimal
Perfect Hashing for Massive Key Sets", SEA 2017). A key's number is the number of
kept places before its own, so about four bits a key are all that is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from utxo_spark.llm.words import mix

ROOM = 1.6


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = mix(np.array([level + 1], np.uint64))
    return (mix(keys.astype(np.uint64) ^ salt) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """One row of places per level, as packed bits, and the number of kept places before each byte."""

    sizes: list[int]
    bits: list[np.ndarray]
    before: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The function of some different keys."""
        sizes, bits, before, placed = [], [], [], 0
        while len(keys):
            size = int(len(keys) * ROOM) + 8
            place = _places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            packed = np.packbits(alone)
            kept = np.bitwise_count(packed).astype(np.int64)
            sizes.append(size)
            bits.append(packed)
            before.append(placed + np.cumsum(kept) - kept)
            placed += int(kept.sum())
            keys = keys[~alone[place]]
        return cls(sizes, bits, before)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers. Another key gets any number or -1, so compare it with the key that has the number."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = _places(keys[left], level, size)
            byte = self.bits[level][place >> 3].astype(np.int64)
            up_to = byte >> (7 - (place & 7))
            here = (up_to & 1).astype(bool)
            rank = self.before[level][place >> 3] + np.bitwise_count(up_to) - 1
            found[left[here]] = rank[here]
            left = left[~here]
        return found
