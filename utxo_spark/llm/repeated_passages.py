"""Removal of passages that occur more than once anywhere in the corpus.

A window is ``length`` consecutive words of one document. Every word that lies
in a window whose word sequence also starts somewhere else, in the same or in
another document, is removed; the first occurrence goes as well. Windows are
judged on the input, so removals do not cause further ones.

1. Every partition counts its windows in a count-min sketch, and the sketches
   are merged. To keep the sketch small, a window is counted by its anchor: the
   shorter run of words inside it that hashes lowest. Neighbouring windows
   mostly have the same anchor, so about a sixth of all places are counted, and
   two places with the same window have the same anchor. The sketch can only
   overestimate, so every repeated window is estimated repeated.
2. Only windows estimated repeated are grouped, by a 128-bit fingerprint, and
   counted exactly. Those that turn out to be alone are false alarms.
3. Each document removes the windows estimated repeated, except its own false
   alarms. These are few, so the texts need not meet a list of every repeat.

The sketch has a fixed size. On a corpus much larger than the sketch more
windows are grouped in step 2; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.llm import count_min
from utxo_spark.llm.shared import merge_all
from utxo_spark.llm.words import Words, find_words, run_hashes, slices, whole_runs, word_hashes

WINDOW_WORDS = 35
SKETCH_BITS = 26


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, for a ufunc that picks one of two."""
    size = 1
    while size * 2 <= width:
        x, size = pick(x[:-size], x[size:]), size * 2
    return pick(x[: len(x) - width + size], x[width - size :]) if width > size else x


def _anchors(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each window, its anchor's hash, hashes of all places that are an anchor)."""
    start = whole_runs(words, length)
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    run = max(1, length * 2 // 3)
    spread = length - run + 1
    inner = run_hashes(hashes, run)
    least = _sliding(np.minimum, inner, spread)
    # A place is an anchor if some window around it has no lower run.
    within = np.zeros(len(inner) + spread - 1, np.uint64)
    within[start + spread - 1] = least[start]
    chosen = _sliding(np.maximum, within, spread) == inner
    return start, least[start], inner[chosen]


def _sketch(docs: DataFrame, length: int, bits: int) -> bytes | None:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = count_min.Counter(bits)
        for rows in slices(batches):
            words = find_words(rows.column("text"))
            counter.add(_anchors(words, word_hashes(words), length)[2])
        yield pa.record_batch([pa.array([counter.packed()], pa.binary())], ["sketch"])

    return merge_all(docs.select("text").mapInArrow(run, "sketch binary"), count_min.merge)


def _false_alarms(docs: DataFrame, sketch, length: int) -> DataFrame:
    """(copy_of, alone): per text, the windows estimated repeated that occur only once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = count_min.Estimates(sketch.value, 2)
        for rows in slices(batches):
            words = find_words(rows.column("text"))
            hashes = word_hashes(words)
            start, anchor, _ = _anchors(words, hashes, length)
            start = start[repeated.reached(anchor)]
            a = run_hashes(hashes, length)[start]
            # Repeats within these rows are written once, with their count.
            _, first, count = np.unique(a, return_index=True, return_counts=True)
            at = start[first]
            b = run_hashes(word_hashes(words, lane=1), length, lane=1)[at]
            text = words.text[at]
            yield pa.record_batch(
                [
                    pa.array(a[first].view(np.int64)),
                    pa.array(b.view(np.int64)),
                    rows.column("digest").take(pa.array(text)),
                    pa.array((at - words.first[text]).astype(np.int32)),
                    pa.array(np.minimum(count, 2).astype(np.int32)),
                ],
                ["a", "b", "digest", "word", "n"],
            )

    found = docs.mapInArrow(run, "a long, b long, digest long, word int, n int")
    counted = found.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.min("digest").alias("copy_of"), F.min("word").alias("word")
    )
    return counted.where("n = 1").groupBy("copy_of").agg(F.collect_list("word").alias("alone"))


def _kept_text(words: Words, keep: np.ndarray, texts: int) -> pa.Array:
    """Per text, its kept words joined by one space."""
    size = (words.end - words.start + 1)[keep]
    begin = np.cumsum(size) - size
    place = np.arange(int(size.sum())) + np.repeat(words.start[keep] - begin, size)
    data = np.append(words.data, np.uint8(0x20))[place]
    last = begin + size - 1
    data[last] = 0x20
    text = words.text[keep]
    final = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
    data = np.delete(data, last[final])
    length = np.bincount(text, size, texts).astype(np.int64)
    length -= length > 0
    offsets = np.append(0, np.cumsum(length))
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(
        pa.string()
    )


def without_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of ``docs`` (doc_id, text).

    ``text`` holds the kept words joined by one space. A null text has no
    words and comes back empty. A row that is repeated whole is a repeat of all
    its windows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, length, sketch_bits))
    # A window that occurs once lies in one text only, so a digest of the text finds it again.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("digest"))
    alarms = _false_alarms(docs.select("text", "digest"), sketch, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = count_min.Estimates(sketch.value, 2)
        for rows in slices(batches):
            words = find_words(rows.column("text"))
            start, anchor, _ = _anchors(words, word_hashes(words), length)
            gone = np.zeros(len(words.start) + length, bool)
            gone[start[repeated.reached(anchor)]] = True
            alone = rows.column("alone")
            owner = np.repeat(np.arange(len(alone)), alone.value_lengths().fill_null(0).to_numpy())
            gone[words.first[owner] + alone.flatten().to_numpy()] = False
            edge = np.zeros(len(gone) + 1, np.int32)
            at = np.flatnonzero(gone)
            edge[at] += 1
            edge[np.minimum(at + length, len(gone))] -= 1
            covered = np.cumsum(edge)[: len(words.start)] > 0
            yield pa.record_batch(
                [
                    rows.column("doc_id"),
                    pa.array(words.count.astype(np.int64)),
                    pa.array(np.bincount(words.text[covered], minlength=rows.num_rows).astype(np.int64)),
                    _kept_text(words, ~covered, rows.num_rows),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    told = docs.join(alarms, docs["digest"] == alarms["copy_of"], "left").select("doc_id", "text", "alone")
    return told.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, text string")
