"""How the tokens of two tokenizers lie over each other, and how common each pair is.

Both tokenizers cut the same bytes. Where both end a token, a group of tokens
ends; an A token and a B token whose bytes overlap are linked. Each link is
weighted by the number of documents in the corpus that link the same two ids.

1. Each task aligns its documents and counts, per pair of ids, the documents that link it.
2. The different pairs get the numbers 0 to n - 1 from a minimal perfect hash
   function, built in blocks of pairs. The tasks' counts become dense vectors in
   the order of these numbers, which are added up in a tree.
3. A second pass aligns the documents again and looks up the count of each link.
   The pair that owns the number is compared, so a pair never takes another's count.

The number of pairs is bounded by the two vocabularies and not by the corpus.
The counts of MOST_PAIRS pairs are sent to the tasks at once; for more, the second
pass is run again with the next ones.

Documents are cut before single spaces that follow another character than white
space. No token of either kind reaches across such a place, so each different
piece is aligned once and remembered. This holds for tokenizers whose tokens have
spaces only in front, and of which the second leaves texts as they are; a text it
would change has no tokens.
"""

from __future__ import annotations

import math
import os
import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from utxo_spark.llm.perfect_hash import PerfectHash
from utxo_spark.llm.shared import merge_all, stage
from utxo_spark.llm.words import mix, slices

MOST_PAIRS = 16_000_000
BLOCK_PAIRS = 250_000
# Characters of the pieces that a worker process remembers, from one task to the next.
REMEMBERED = 4_000_000
# The first tokenizer's results take about a thousand times as many bytes as pieces.
LEARNED_AT_ONCE = 30_000
# Pieces that the first tokenizer gets as one text, as each call costs it more than a short piece does.
JOINED = 1_000
# Bits of an id; a pair of ids is one number, the A id first.
ID_BITS = 20

_BREAK = re.compile(r"(?<=\S) (?!\Z)")
# Texts with none of these inside break at every space.
_BEFORE_SPACE = [chr(i) + " " for i in range(0x3001) if chr(i).isspace()]
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _cut(text: str | None) -> list[str]:
    """The pieces of a text, each without the space before it."""
    if not text:
        return []
    if text[0] == " " or text[-1] == " " or any(pair in text for pair in _BEFORE_SPACE):
        return _BREAK.split(text)
    return text.split(" ")


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


class Pieces:
    """The pieces of text met so far and their alignments, in arrays by number of piece, of link and of token."""

    def __init__(self, a: bytes, b: bytes):
        self.a = Tokenizer.from_buffer(a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        # Spark runs a task on every core, so the encoder needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.b = SentencePieceProcessor(model_proto=b)
        letters = _byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode()
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ]
        self.size_a, self.size_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # Each id with what may follow it in a group.
        self.names = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        # A piece not met before gets the next number.
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.letters = 0
        # Tokens in the order of their groups, as places in ``names``.
        self.marked = np.zeros(0, np.int32)
        # Per piece: A tokens, B tokens, groups, links, and 1 if the tokenizers do not give the text back.
        self.counts = np.zeros((5, 0), np.int64)
        self.links = np.zeros(0, np.int64)

    def _given_back(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether the tokens of both kinds have the bytes of the text."""
        raw = text.encode()
        return raw == b"".join(map(self.bytes_a.__getitem__, a.tolist())) == b"".join(map(self.bytes_b.__getitem__, b.tolist()))

    def _first(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The A tokens of all texts, and how many each text has."""
        # White space at the end of a text would go with the space that begins the next one.
        apart = [i for i, text in enumerate(texts, 1) if text[-1].isspace()]
        cuts = sorted({*range(0, len(texts), JOINED), *apart, len(texts)})
        runs = self.a.encode_batch_fast(["".join(texts[i:j]) for i, j in pairwise(cuts)], add_special_tokens=False)
        tokens = np.concatenate([np.array(run.ids, np.int64) for run in runs])
        ends = np.append(0, np.cumsum(self.size_a[tokens]))
        bounds = np.cumsum([0, *(len(text.encode()) for text in texts)])
        at = np.searchsorted(ends, bounds)
        if ends[-1] == bounds[-1] and (ends[at] == bounds).all():
            return tokens, np.diff(at)
        each = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        return _flat(each), np.array([*map(len, each)])

    def _learn(self, pieces: list[str]) -> None:
        texts = [" " + piece for piece in pieces]
        a, n_a = self._first(texts)
        b = self.b.encode(pieces, num_threads=1)
        b, n_b = _flat(b), np.array([*map(len, b)])
        changed = np.zeros(len(pieces), np.int64)
        if not self._given_back("".join(texts), a, b):
            own_a, own_b = (np.split(x, np.cumsum(n)[:-1]) for x, n in ((a, n_a), (b, n_b)))
            changed[:] = [not self._given_back(*x) for x in zip(texts, own_a, own_b, strict=True)]
            a, b = (x[np.repeat(changed == 0, n)] for x, n in ((a, n_a), (b, n_b)))
            n_a, n_b = n_a * (1 - changed), n_b * (1 - changed)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Each stretch up to the next end of either kind lies in one A and one B token: it is their link.
        ends = _different(np.append(end_a, end_b))
        of_a, of_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        both = (end_a[of_a] == ends) & (end_b[of_b] == ends)
        piece = np.repeat(np.arange(len(pieces)), n_a)[of_a]
        n_links, n_groups = (np.bincount(x, minlength=len(pieces)) for x in (piece, piece[both]))
        # A group's A tokens come before its B tokens; the last of each are marked.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[of_a[both]], last_b[of_b[both]] = 1, 1
        group = np.append(2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1)
        marked = np.append(3 * a + last_a, 3 * b + 2 * last_b)[np.argsort(group, kind="stable")]
        self.marked = np.append(self.marked, marked.astype(np.int32))
        self.letters += sum(map(len, pieces))
        self.counts = np.hstack([self.counts, [n_a, n_b, n_groups, n_links, changed]])
        self.links = np.append(self.links, a[of_a] << ID_BITS | b[of_b])

    def groups(self, numbers: np.ndarray, first: np.ndarray) -> list[str]:
        """The groups of texts given by their pieces."""
        many = self.counts[0] + self.counts[1]
        marked = self.marked[_ranges((np.cumsum(many) - many)[numbers], many[numbers])]
        names, ends = [*map(self.names.__getitem__, marked.tolist())], np.append(0, np.cumsum(many[numbers]))[first].tolist()
        return ["".join(names[i:j])[:-1] for i, j in zip(ends, ends[1:], strict=False)]

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(the pieces' numbers, text by text; the number of each text's first piece, and at the end of all pieces)."""
        cut = [*map(_cut, texts)]
        if self.letters > REMEMBERED:
            self.forget()
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64)
        new = [*islice(reversed(self.number), len(self.number) - known)][::-1]
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[start : start + LEARNED_AT_ONCE])
        return numbers, np.cumsum([0, *map(len, cut)])


@lru_cache(1)
def _pieces(a: bytes, b: bytes) -> Pieces:
    """The pieces that this process has met."""
    return Pieces(a, b)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.diff(np.append(0, np.cumsum(values))[first])


def _ranges(start: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many of each."""
    return np.repeat(start - np.cumsum(many) + many, many) + np.arange(int(many.sum()))


def _different(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is faster here than numpy's own hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _distinct(pairs: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs with the sums of their documents."""
    pairs, which = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(which, documents, len(pairs)).astype(np.int64)


def _linked(known: Pieces, texts: list[str | None]) -> np.ndarray:
    """The pairs that each text links, each pair once a text."""
    numbers, first = known.of(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    text, piece = np.divmod(_different(text * len(known.number) + numbers), max(1, len(known.number)))
    whole = np.bincount(text, known.counts[4][piece], len(texts)) == 0
    text, piece = text[whole[text]], piece[whole[text]]
    many = known.counts[3]
    link = _ranges((np.cumsum(many) - many)[piece], many[piece])
    linked = np.repeat(text, many[piece]) << 2 * ID_BITS | known.links[link]
    return _different(linked) & (1 << 2 * ID_BITS) - 1


def _block(pairs: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each pair; all pairs of one A id are in one block."""
    return (mix((pairs >> ID_BITS).astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _counted(docs: DataFrame, pieces: Callable[[], Pieces]) -> DataFrame:
    """(pair, documents): how many documents of a task link the pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs, documents = pieces(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches):
            more = _linked(known, batch.column("text").to_pylist())
            pairs, documents = _distinct(np.append(pairs, more), np.append(documents, np.ones(len(more), np.int64)))
        yield pa.record_batch([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    return docs.select("text").mapInArrow(run, "pair long, documents long")


class Counts:
    """The document counts of the pairs of some blocks, found by the pairs' perfect hash functions."""

    def __init__(self, blocks: int, functions: dict[int, tuple[PerfectHash, np.ndarray]]):
        self.blocks = blocks
        self.functions, start = {}, 0
        for block, (function, pairs) in functions.items():
            self.functions[block] = function, start
            start += len(pairs)
        self.pairs = np.concatenate([pairs for _, pairs in functions.values()] or [np.zeros(0, np.int64)])

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number, -1 for pairs of other blocks."""
        found, block = np.full(len(pairs), -1), _block(pairs, self.blocks)
        for i in np.unique(block).tolist():
            if i in self.functions:
                function, start = self.functions[i]
                rows = np.flatnonzero(block == i)
                found[rows] = function.numbers(pairs[rows]) + start
        found[(found < 0) | (self.pairs[found] != pairs)] = -1
        return found

    def add(self, counts: np.ndarray) -> None:
        """Keep the counts, and which of them are the highest of their A id."""
        a = self.pairs >> ID_BITS
        highest = np.zeros(int(a.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, a, counts)
        self.counts, self.best = counts, counts == highest[a]


def _functions(pairs: DataFrame, blocks: int) -> DataFrame:
    """(block, function, pairs): the perfect hash function of each block, and its pairs in the order of their numbers."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("pair").to_numpy()
        function = PerfectHash.of(keys)
        ordered = np.empty_like(keys)
        ordered[function.numbers(keys)] = keys
        return pa.table({"block": table.column("block")[:1], "function": [pickle.dumps(function)], "pairs": [ordered.tobytes()]})

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch.column("pair").to_numpy(), blocks)
            yield pa.record_batch([batch.column("pair"), pa.array(block)], ["pair", "block"])

    placed = pairs.mapInArrow(blocked, "pair long, block long")
    return placed.groupBy("block").applyInArrow(build, "block long, function binary, pairs binary")


def _summed(counted: DataFrame, counts: Counts) -> np.ndarray:
    """The documents of each pair in the order of the pairs' numbers: one dense vector a task, added up in a tree."""
    spark = counted.sparkSession
    shared = spark.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value.pairs), np.int64)
        for batch in batches:
            at = shared.value.numbers(batch.column("pair").to_numpy())
            np.add.at(vector, at[at >= 0], batch.column("documents").to_numpy()[at >= 0])
        yield pa.record_batch([pa.array([vector.tobytes()])], ["vector"])

    vectors = counted.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(run, "vector binary")
    total = merge_all(vectors, lambda x, y: (np.frombuffer(x, np.int64) + np.frombuffer(y, np.int64)).tobytes())
    return np.frombuffer(total or b"", np.int64)


def pair_counts(docs: DataFrame, pieces: Callable[[], Pieces]) -> Iterator[Counts]:
    """How many documents link each pair of ids, in parts of about MOST_PAIRS pairs at most."""
    counted = stage(_counted(docs, pieces), "pair-counts")
    pairs = stage(counted.select("pair").distinct(), "pairs")
    blocks = max(1, math.ceil(pairs.count() / BLOCK_PAIRS))
    functions = stage(_functions(pairs, blocks), "pair-functions")
    at_once = max(1, MOST_PAIRS // BLOCK_PAIRS)
    for start in range(0, blocks, at_once):
        rows = functions.where(F.col("block").between(start, start + at_once - 1)).collect()
        found = {row["block"]: (pickle.loads(row["function"]), np.frombuffer(row["pairs"], np.int64)) for row in rows}
        counts = Counts(blocks, found)
        counts.add(_summed(counted, counts))
        yield counts


def _weighed(docs: DataFrame, pieces: Callable[[], Pieces], counts: Counts, last: bool) -> DataFrame:
    """The documents with the weights of their links added; in the end with their groups instead of their texts."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def weights(links: np.ndarray) -> np.ndarray:
        at = shared.value.numbers(links)
        found = at >= 0
        out = np.zeros((2, len(links)), np.int64)
        out[:, found] = shared.value.best[at[found]], shared.value.counts[at[found]]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = pieces(), np.zeros((2, 0), np.int64)
        for batch in slices(batches):
            numbers, first = known.of(batch.column("text").to_pylist())
            if weight.shape[1] > len(known.links):  # the pieces were forgotten in between
                weight = np.zeros((2, 0), np.int64)
            weight = np.hstack([weight, weights(known.links[weight.shape[1] :])])
            ends = np.append(0, np.cumsum(known.counts[3]))
            per_piece = np.diff(np.hstack([np.zeros((2, 1), np.int64), np.cumsum(weight, 1)])[:, ends])
            whole = _sums(known.counts[4][numbers], first) == 0
            best, total = (_sums(x[numbers], first) * whole for x in per_piece)
            out = {
                "doc_id": batch.column("doc_id"),
                "text": batch.column("text"),
                "n_best": pa.array(best + batch.column("n_best").to_numpy()),
                "count_sum": pa.array(total + batch.column("count_sum").to_numpy()),
            }
            if last:
                del out["text"]
                for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links")):
                    out[name] = pa.array(_sums(known.counts[i][numbers], first) * whole)
                groups = known.groups(numbers, first)
                out["groups"] = pa.array([x if good else "" for x, good in zip(groups, whole.tolist(), strict=True)], pa.string())
                out = {name: out[name] for name in (field.split()[0] for field in RESULT.split(", "))}
            yield pa.record_batch(list(out.values()), list(out))

    return docs.mapInArrow(run, RESULT if last else "doc_id long, text string, n_best long, count_sum long")


def aligned(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Both tokenizations of every row of ``docs`` (doc_id, text) side by side, with the weights of their links.

    ``a`` is the definition of a byte-level tokenizer and ``b`` a sentence-piece
    model; both read the text after a space. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair is the most common one of its A
    id), count_sum (the sum of the links' counts) and groups, such as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts have no tokens. Repeated rows count
    as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def pieces() -> Pieces:
        return _pieces(*shared.value)

    zero = F.lit(0).cast("long")
    rows = docs.select("doc_id", "text")
    parts = list(pair_counts(rows, pieces))
    rows = rows.select("doc_id", "text", zero.alias("n_best"), zero.alias("count_sum"))
    for i, counts in enumerate(parts, 1):
        rows = _weighed(rows, pieces, counts, i == len(parts))
    return rows
