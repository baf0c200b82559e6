"""Toxicity scores from weak supervision.

Many weak voters look at a bounded sample of documents: insults of a lexicon,
patterns such as threats, word stems that the labelled part of the sample shows
mostly in toxic texts, and the given labels themselves. None of them is taken at
its word. A generative model with an unknown true label estimates, by expectation
maximisation, how often each voter speaks up on toxic and on clean texts, and how
much the voters merely repeat each other; voters that go together share their
weight. A linear classifier of word stems is then fitted to the model's posterior
labels and scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from utxo_spark.llm.labelled import training_sample
from utxo_spark.llm.words import LOWER, Words, find_words, slices, word_hashes

SAMPLE_ROWS = 4096
# Common English insults, one voter each.
LEXICON = (
    "bastard bitch clown coward cretin creep degenerate dimwit disgusting dumb dumbass filth fool freak garbage "
    "hideous idiot idiotic imbecile jerk liar loser lowlife lunatic maggot moron moronic nasty parasite pathetic "
    "pervert pig psycho rat retard scum scumbag sick slut stupid swine trash ugly vermin vile whore worthless"
).split()
PATTERNS = {
    "threat": r"\b(?:kill|hurt|beat|shoot|stab) (?:you|him|her|them|yourself)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|screw you)\b",
    "addressed": r"\byou(?:'re| are)? (?:such )?an? (?:\w+ )?(?:" + "|".join(LEXICON) + r")\b",
    "hatred": r"\bi hate (?:you|them|these|those|all)\b",
}
# First bytes of a word that stand for its stem; 0 is the whole word.
STEMS = (4, 6, 0)
COLUMNS = 1 << 16
MINED_VOTERS = 96
FEATURES = 400


def _unpunctuated() -> np.ndarray:
    return np.array([not chr(x).isalnum() for x in range(128)] + [False] * 128)


_BETWEEN = _unpunctuated()


def stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of every word stem, as often as it occurs."""
    words = find_words(texts, _BETWEEN)
    text, column = [], []
    for size in STEMS:
        cut: Words = words
        if size:
            long = words.end - words.start >= size
            cut = replace(words, start=words.start[long], end=words.start[long] + size, text=words.text[long])
        hashes = word_hashes(cut, LOWER)
        text.append(cut.text)
        column.append(((hashes + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(text), np.concatenate(column)


def rule_votes(text: str) -> list[bool]:
    """What the lexicon and pattern voters say."""
    text = text.lower()
    found = set(re.findall(r"\w+", text))
    return [word in found for word in LEXICON] + [bool(re.search(x, text)) for x in PATTERNS.values()]


class _Presence:
    """Which columns occur in which text, as a list of the pairs: most columns are in few texts."""

    def __init__(self, columns: list[np.ndarray]):
        self.texts = len(columns)
        self.text = np.repeat(np.arange(self.texts, dtype=np.int32), [len(x) for x in columns])
        self.column = np.concatenate(columns)

    def totals(self, weight: np.ndarray) -> np.ndarray:
        """Per column: the weights of the texts that have it, summed."""
        return np.bincount(self.column, weight[self.text], COLUMNS)

    def table(self, chosen: np.ndarray) -> np.ndarray:
        """One row per text and one column per chosen column: is it there?"""
        place = np.full(COLUMNS, -1)
        place[chosen] = np.arange(len(chosen))
        at = place[self.column]
        found = np.zeros((self.texts, len(chosen)), bool)
        found[self.text[at >= 0], at[at >= 0]] = True
        return found


def _mined(present: _Presence, label: np.ndarray) -> np.ndarray:
    """Columns that occur far more often in texts labelled toxic."""
    toxic, clean = present.totals(label == 1), present.totals(label == 0)
    rate = (toxic + 0.5) / ((label == 1).sum() + 1), (clean + 0.5) / ((label == 0).sum() + 1)
    merit = np.where((toxic >= 3) & (rate[0] > 5 * rate[1]), np.log(rate[0] / rate[1]) * np.sqrt(toxic), 0)
    best = np.argsort(-merit, kind="stable")[:MINED_VOTERS]
    return best[merit[best] > 0]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, given 0/1 votes and a first guess.

    A voter that does not speak up abstains: its silence says nothing.
    """
    votes = votes[:, votes.any(0)].astype(np.float64)
    belief = start.astype(np.float64)
    for _ in range(rounds):
        toxic, clean = belief, 1 - belief
        speaks = (toxic @ votes + 0.5) / (toxic.sum() + 1), (clean @ votes + 0.5) / (clean.sum() + 1)
        # What voters have in common beyond the label they both see.
        rest = votes - np.outer(toxic, speaks[0]) - np.outer(clean, speaks[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.where(together > 0.1, together, 0).sum(0).clip(1)
        prior = np.log((toxic.sum() + 1) / (clean.sum() + 1))
        belief = 1 / (1 + np.exp(-np.clip(prior + votes @ (share * np.log(speaks[0] / speaks[1])), -30, 30)))
    return belief


def _linear(present: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([present, np.ones(len(present))]).astype(np.float64)
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    weight = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (guess - target) + penalty * weight
        step = np.linalg.solve((x.T * (guess * (1 - guess) + 1e-6)) @ x + np.diag(penalty), slope)
        weight -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
    return weight[:-1], float(weight[-1])


def _fit(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, float] | None:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, column = stems(part.column("text"))
            own = [np.unique(column[text == i]).astype(np.int32) for i in range(part.num_rows)]
            votes = [bytes(rule_votes(x)) for x in part.column("text").to_pylist()]
            yield pa.record_batch(
                [
                    part.column("doc_id").cast(pa.string()),
                    part.column("label").cast(pa.int32()),
                    pa.array([x.tobytes() for x in own], pa.binary()),
                    pa.array(votes, pa.binary()),
                ],
                ["doc_id", "label", "stems", "votes"],
            )

    sample = training_sample(docs, labels, "toxic", rows)
    sample = sorted(sample.mapInArrow(run, "doc_id string, label int, stems binary, votes binary").collect())
    label = np.array([row.label for row in sample])
    if len(np.unique(label)) < 2:
        return None
    present = _Presence([np.frombuffer(row.stems, np.int32) for row in sample])
    mined = _mined(present, label)
    rules = np.stack([np.frombuffer(row.votes, bool) for row in sample])
    votes = np.column_stack([rules, present.table(mined)])
    # The given labels vote too, and so does the silence of all others.
    votes = np.column_stack([votes, ~votes.any(1), label == 1, label == 0])
    belief = label_model(votes, np.where(label == 1, 0.9, 0.1))
    # The columns whose presence goes along with the belief most.
    even = belief - belief.mean()
    pull = np.abs(present.totals(even)) / np.sqrt(present.totals(np.ones(len(sample))) + 1)
    chosen = np.argsort(-pull, kind="stable")[:FEATURES]
    weight, bias = _linear(present.table(chosen), belief)
    weights = np.zeros(COLUMNS)
    weights[chosen] = weight
    return weights, bias


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): from 0 to 1, higher for more likely toxic.

    Learns from ``labels`` (doc_id, toxic). Null and empty texts score 0, and so
    does every text if the labels don't show both kinds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            score = np.zeros(rows.num_rows)
            if model.value:
                weights, bias = model.value
                text, column = stems(rows.column("text"))
                known = weights[column] != 0
                cell = np.unique(text[known] * COLUMNS + column[known])
                total = np.bincount(cell // COLUMNS, weights[cell % COLUMNS], rows.num_rows) + bias
                score[np.unique(text)] = (1 / (1 + np.exp(-np.clip(total, -30, 30))))[np.unique(text)]
            yield pa.record_batch([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
