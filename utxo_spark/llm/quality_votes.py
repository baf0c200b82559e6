"""Quality scores by a vote of the nearest labelled documents.

A text becomes a latent-semantic vector: counts of its byte pairs, damped and
weighted by rarity, projected on the leading singular vectors of a bounded
labelled sample. One more coordinate tells which share of its words repeats the
word before, which pairs of bytes don't show. One task learns the vectors from the
sample, so that the driver meets only the result, which is broadcast. Every document
is compared with all of them by exact cosine, a block of documents at a time,
and its nearest neighbours vote, each with the weight of its similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from utxo_spark.llm.labelled import training_sample
from utxo_spark.llm.words import encoded, find_words, slices, word_hashes

SAMPLE_ROWS = 4096
TOPICS = 64
NEIGHBOURS = 25
# Byte pairs share this many columns.
COLUMNS = 2048
# A neighbour weighs its cosine to this power, so that near ones outvote far ones.
SHARPNESS = 8
# Length of the coordinate for repeated words in a text of nothing else; the rest has length 1.
STUTTER = 2.0
# Most counts are 0, so the sample is shuffled compressed.
_CODEC = "zstd"


def counted(texts: pa.Array) -> np.ndarray:
    """Per text: how often each pair of neighbouring bytes occurs, then how many words repeat the one before, and all words."""
    words = find_words(texts)
    hashes = word_hashes(words)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1]))[: len(hashes)]
    repeats = np.bincount(words.text[again], minlength=len(texts))
    return np.column_stack([_pair_counts(texts), repeats, words.count]).astype(np.float32)


def _pair_counts(texts: pa.Array) -> np.ndarray:
    data, _, length = encoded(texts)
    text = np.repeat(np.arange(len(length)), length)
    pair = data[:-1].astype(np.int64) * 256 + data[1:]
    column = (pair * 2654435761 >> 9) % COLUMNS
    whole = text[:-1] == text[1:]
    cells = np.bincount(text[:-1][whole] * COLUMNS + column[whole], minlength=len(length) * COLUMNS)
    return cells.reshape(len(length), COLUMNS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class _Voters:
    """The labelled vectors, and how a text becomes such a vector."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        pairs = counts[:, :COLUMNS]
        self.rarity = np.log((1 + len(pairs)) / (1 + (pairs > 0).sum(0))).astype(np.float32) + 1
        weighted = _unit(np.log1p(pairs) * self.rarity)
        value, vector = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        self.topics = vector[:, np.argsort(-value)[:TOPICS]].astype(np.float32)
        self.vectors, self.labels = self.vector(counts), labels.astype(np.float32)

    def vector(self, counts: np.ndarray) -> np.ndarray:
        meaning = _unit(_unit(np.log1p(counts[:, :COLUMNS]) * self.rarity) @ self.topics)
        repeats, words = counts[:, COLUMNS:].T
        return _unit(np.column_stack([meaning, STUTTER * repeats / np.maximum(words, 1)]).astype(np.float32))

    def vote(self, counts: np.ndarray) -> np.ndarray:
        cosine = self.vector(counts) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.clip(np.take_along_axis(cosine, nearest, 1), 1e-6, 1) ** SHARPNESS
        share = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return np.where(counts.any(1), share, self.labels.mean())


def _fit(docs: DataFrame, labels: DataFrame, sample_rows: int) -> _Voters | None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = counted(part.column("text")).astype(np.int32)
            yield pa.record_batch(
                [
                    part.column("doc_id").cast(pa.string()),
                    part.column("label").cast(pa.int32()),
                    pa.array([pa.compress(x.tobytes(), _CODEC, asbytes=True) for x in counts], pa.binary()),
                ],
                ["doc_id", "label", "counts"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(row for part in batches for row in zip(*(x.to_pylist() for x in part.columns), strict=True))
        if not sample:
            return
        counts = np.empty((len(sample), COLUMNS + 2), np.float32)
        for own, (_, _, packed) in zip(counts, sample, strict=True):
            own[:] = np.frombuffer(pa.decompress(packed, own.nbytes, _CODEC, asbytes=True), np.int32)
        voters = _Voters(counts, np.array([label for _, label, _ in sample]))
        yield pa.record_batch([pa.array([pickle.dumps(voters)], pa.binary())], ["voters"])

    sample = training_sample(docs, labels, "quality", sample_rows)
    sample = sample.mapInArrow(count, "doc_id string, label int, counts binary").repartition(1)
    found = sample.mapInArrow(learn, "voters binary").collect()
    return pickle.loads(found[0].voters) if found else None


def _scores(voters: _Voters | None, texts: pa.Array) -> np.ndarray:
    return voters.vote(counted(texts)).astype(np.float64) if voters else np.full(len(texts), 0.5)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): from 0 to 1, higher for texts like those labelled 1.

    Learns from ``labels`` (doc_id, quality). A null or empty text scores the
    sample's mean label; without any label every text scores 0.5.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    voters = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            score = _scores(voters.value, rows.column("text"))
            yield pa.record_batch([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def with_quality(docs: DataFrame, labels: DataFrame, least: float, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns, that score ``least`` or more."""
    voters = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield rows.filter(pa.array(_scores(voters.value, rows.column("text")) >= least))

    # Arrow functions take no column whose name has a dot.
    plain = docs.toDF(*(name if name == "text" else f"column {i}" for i, name in enumerate(docs.columns)))
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
