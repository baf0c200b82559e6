"""A count-min sketch that tells hashes seen never, once, and more than once.

Each hash has one cell in every row of the sketch. A cell counts all hashes
that fall into it, so the least of a hash's cells is never below its true
count. Counts above two are all kept as two. Sketches of parts of the data are
merged by adding them cell by cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from utxo_spark.llm.words import mix

ROWS = 2
_CODEC = "zstd"


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(0x51ED2701 * (row + 1))) >> np.uint64(64 - bits)).astype(np.int64)


class Counter:
    """Counts the hashes of one partition; ``bits`` fixes the sketch at 2**bits cells a row."""

    def __init__(self, bits: int):
        self.bits = bits
        self.cells = np.zeros((ROWS, 1 << bits), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row in range(ROWS):
            cell, count = np.unique(_cells(hashes, row, self.bits), return_counts=True)
            self.cells[row, cell] = np.minimum(self.cells[row, cell] + np.minimum(count, 2), 2)

    def packed(self) -> bytes:
        return _pack(np.stack([np.packbits(self.cells >= n, axis=1) for n in (1, 2)]))


def _pack(planes: np.ndarray) -> bytes:
    return len(planes.tobytes()).to_bytes(8, "little") + pa.compress(planes.tobytes(), _CODEC, asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), _CODEC, asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(2, ROWS, -1)


def merge(a: bytes, b: bytes) -> bytes:
    (once_a, twice_a), (once_b, twice_b) = _unpack(a), _unpack(b)
    return _pack(np.stack([once_a | once_b, twice_a | twice_b | (once_a & once_b)]))


class Estimates:
    """The merged sketch: which hashes may have been seen at least once, or at least twice."""

    def __init__(self, packed: bytes | None, times: int):
        self.plane = None if packed is None else _unpack(packed)[times - 1]

    def reached(self, hashes: np.ndarray) -> np.ndarray:
        if self.plane is None:
            return np.zeros(len(hashes), bool)
        bits = int(self.plane.shape[1] * 8).bit_length() - 1
        out = np.ones(len(hashes), bool)
        for row in range(ROWS):
            cell = _cells(hashes, row, bits)
            out &= (self.plane[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
        return out
