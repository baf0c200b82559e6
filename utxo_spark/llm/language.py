"""Language identification with string kernels.

Two texts are as similar as the sets of byte n-grams (one to three bytes, in
lower case) that occur in them: a blended-spectrum presence kernel, scaled to 1
for equal sets. A kernel ridge regression for each language against the rest is
fitted on a bounded labelled sample. Nyström landmarks, a part of that sample,
stand in for all of it, so a text is scored by its kernel with the landmarks: one
product of the batch's presence matrix with theirs, and one with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from utxo_spark.llm.labelled import training_sample
from utxo_spark.llm.words import LOWER, encoded, slices

SAMPLE_ROWS = 2048
LANDMARKS = 256
RIDGE = 1e-2
# N-grams share this many columns.
COLUMNS = 8192
UNKNOWN = "und"


def presence(texts: pa.Array) -> np.ndarray:
    """A 0/1 matrix: which n-grams of one to three bytes occur in each text."""
    data, _, length = encoded(texts)
    data = LOWER[data].astype(np.int64)
    text = np.repeat(np.arange(len(length)), length)
    out = np.zeros((len(length), COLUMNS), np.float32)
    gram = np.zeros(len(data), np.int64)
    for n in range(1, 4):
        gram = gram[: len(data) - n + 1] * 256 + data[n - 1 :]
        whole = text[: len(gram)] == text[n - 1 :]
        column = ((gram + n) * 2654435761 >> 7) % COLUMNS
        out[text[: len(gram)][whole], column[whole]] = 1
    return out


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))
    return a @ b.T / scale


def _fit(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, landmarks, weights)"""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams = np.packbits(presence(part.column("text")).astype(bool), axis=1)
            yield pa.record_batch(
                [part.column("doc_id").cast(pa.string()), part.column("label"), pa.array([x.tobytes() for x in grams])],
                ["doc_id", "label", "grams"],
            )

    sample = training_sample(docs, labels, "lang", rows)
    sample = sorted(sample.mapInArrow(run, "doc_id string, label string, grams binary").collect())
    if not sample:
        return [], np.zeros((0, COLUMNS), np.float32), np.zeros((0, 0), np.float32)
    languages = sorted({row.label for row in sample})
    grams = np.unpackbits(np.stack([np.frombuffer(row.grams, np.uint8) for row in sample]), axis=1).astype(np.float32)
    is_language = np.array([[row.label == x for x in languages] for row in sample], np.float64)
    marks = grams[np.random.default_rng(0).permutation(len(grams))[:LANDMARKS]]
    value, vector = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    used = value > 1e-6 * value[-1]
    root = vector[:, used] / np.sqrt(value[used])
    mapped = _kernel(grams, marks) @ root
    # Every language weighs the same, however many documents it has.
    weight = (is_language / is_language.sum(0)).sum(1)[:, None] * len(sample) / len(languages)
    gram = mapped.T @ (weight * mapped) + RIDGE * len(sample) / 100 * np.eye(mapped.shape[1])
    return languages, marks, (root @ np.linalg.solve(gram, mapped.T @ (weight * is_language))).astype(np.float32)


def identify_language(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` (doc_id, text).

    Learns from the languages named in ``labels`` (doc_id, lang). A text that is
    null or has no letter is 'und' with score 0, and so is every text when
    there is nothing to learn from.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, marks, weights = model.value
        names = pa.array([*languages, UNKNOWN])
        for rows in slices(batches):
            text = rows.column("text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(text), len(languages)), np.zeros(len(text))
            if languages:
                scores = _kernel(presence(text), marks) @ weights
                best = np.where(letters, scores.argmax(1), best)
                score = np.where(letters, np.clip(scores.max(1), 0, 1), 0)
            yield pa.record_batch(
                [rows.column("doc_id"), names.take(pa.array(best)), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
