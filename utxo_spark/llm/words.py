"""Words of whole texts and hashes of word runs, computed for a batch of texts at once.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These six are single bytes in
UTF-8 and never part of another character, so words are found in the encoded
bytes of an Arrow string column without decoding or splitting single texts.

Hashes are equal in every task and run: nothing about them depends on the
batch a text happens to be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes worked on at once; a task needs about 40 times as much memory.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32

_STEP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, (2, 256), np.uint64, endpoint=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of at most SLICE_ROWS rows and about SLICE_BYTES of text.

    A text longer than that is a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(encoded(batch.column(column))[2])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + SLICE_BYTES, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, offset of each text, length of each text in bytes); a null text has length 0."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at[:-1] - at[0], np.diff(at)


@dataclass
class Words:
    """All words of some texts, in order."""

    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    text: np.ndarray  # which text each word is of
    first: np.ndarray  # number of the first word of each text, and at the end the number of words

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """The words of the texts; ``between`` says which bytes are not part of a word."""
    data, offset, length = encoded(texts)
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    full = offset[length > 0]
    opens[full] = inside[full]  # a text's first byte opens a word whatever the text before ends with
    closes = inside
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, np.append(offset, len(data)))
    return Words(data, start, end, np.repeat(np.arange(len(offset)), np.diff(first)), first)


def word_hashes(words: Words, case: np.ndarray = AS_IS, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; the two lanes are independent of each other."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    size = words.end - words.start
    begin = np.cumsum(size) - size
    place = np.arange(int(size.sum()), dtype=np.int64)
    byte = words.data[place + np.repeat(words.start - begin, size)]
    place -= np.repeat(begin, size)
    power = np.multiply.accumulate(np.full(int(size.max()), _STEP[lane]))
    return mix(np.add.reduceat(_BYTE[lane][case][byte] * power[place], begin))


def run_hashes(hashes: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each word on; the last ``length - 1`` starts have none.

    Runs are put together from runs of half the length, so a long run costs
    little more than a short one.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    step, out, done = _STEP[1 - lane], None, 0
    power, run, size = step, hashes, 1
    shift = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                out = run if out is None else out[: len(run) - done] + shift * run[done:]
                shift, done = shift * power, done + size
            if size * 2 > length:
                break
            run = run[:-size] + power * run[size:]
            power, size = power * power, size * 2
    return mix(out[: len(hashes) - length + 1])


def whole_runs(words: Words, length: int) -> np.ndarray:
    """The word numbers at which a run of ``length`` words starts that stays within its text."""
    n = len(words.start) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.text[:n] == words.text[length - 1 :])
