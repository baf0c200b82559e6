"""Benchmark decontamination: documents that hold passages of test items, changed words or not.

Words are compared in lower case and without punctuation. A seed is a fixed
mask over consecutive words that looks at some of them and ignores the others,
so a seed still hits when the ignored words were replaced. The masks are chosen
so that wherever a fifth of a passage's words is replaced, one of them hits. All
seeds of the test items are hashed, and the same seeds of every document are
looked up among them.

Each hit lays the item along the document at one offset. The words around the
hit are then compared one by one: a document is contaminated if at least
``MIN_WORDS`` consecutive places (or the whole item, if it is shorter) agree in
``PERCENT`` of their words. For an item of fewer than ``EXACT_WORDS`` words that
means word for word.

So short an item, an answer like "yes", also stands in many clean documents. It is
reported like any other, but documents are removed only for items of at least
``REMOVE_WORDS`` words.

Where a text repeats itself, seeds hit in long rows along the same offsets. Only
the first hit of each row is followed up.

The items are taken in blocks of bounded size. A block is broadcast and all
documents are read against it, so a benchmark of any size needs no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.llm.shared import keyed, row_key
from utxo_spark.llm.words import Words, find_words, mix, slices, word_hashes

# The words that each seed looks at. One of SEEDS hits any 15 words of which 3 differ and any
# 20 of which 4 do; one of SHORT_SEEDS any 8 of which 1 does and any 10 of which 2 do; one of
# TINY_SEEDS any 5 to 7 of which 1 does.
SEEDS = ("11101111", "11010010111", "1110100010011", "1101110011", "11110001011", "1000101010111")
SHORT_SEEDS = ("111111", "1110111", "11011011", "111000111", "1101001011")
TINY_SEEDS = ("1111", "10111", "11011", "11101")
SEEDS_WORDS = 15
SHORT_WORDS = 8
EXACT_WORDS = 5
REMOVE_WORDS = 8
MIN_WORDS = 20
PERCENT = 80
# Bytes of item text that one block may hold.
BLOCK_BYTES = 16 << 20
# Words compared at once where an item hits a text at many offsets.
COMPARED = 1 << 20

_PUNCTUATION = np.array([not chr(x).isalnum() for x in range(128)] + [False] * 128)
# The same words as a pattern.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def seeds_for(n_words: int) -> tuple[str, ...]:
    """The masks under which an item of so many words is looked up."""
    if n_words >= SEEDS_WORDS:
        return SEEDS
    if n_words >= SHORT_WORDS:
        return SHORT_SEEDS
    return TINY_SEEDS if n_words >= EXACT_WORDS else ("1" * n_words,)


def _seed_hashes(words: Words, hashes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, hash, hash one word before) of every place where the seed fits into one text.

    The hash before is 0 at the first place of a text.
    """
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total = (total + hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
    total = mix(total)
    before = np.append(np.uint64(0), total[:-1])
    before[words.first[:-1][words.first[:-1] < n]] = 0
    at = np.flatnonzero(words.text[:n] == words.text[len(mask) - 1 :])
    return at, total[at], before[at]


def _lower() -> Column:
    """The text in lower case, letters of all alphabets."""
    return F.lower("text").alias("text")


def _read(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = find_words(texts, _PUNCTUATION)
    return words, word_hashes(words)


class _Items:
    """The words and seeds of one block of test items."""

    def __init__(self, ids: list, texts: list):
        self.ids = ids
        self.words, self.hashes = _read(pa.array(texts, pa.string()))
        # Items of SEEDS_WORDS and more words share their masks.
        size = np.minimum(self.words.count, SEEDS_WORDS)
        # Per mask: (hash, hash before, first word) of the items' seeds, in order.
        self.seeds = {}
        for mask in sorted({mask for n in np.unique(size[size > 0]).tolist() for mask in seeds_for(n)}):
            own = np.array([mask in seeds_for(n) for n in range(SEEDS_WORDS + 1)])[size]
            at, found, before = _seed_hashes(self.words, self.hashes, mask)
            order = np.lexsort((before, found))
            order = order[own[self.words.text[at[order]]]]
            self.seeds[mask] = found[order], before[order], at[order]

    def hits(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Rows of (text, item, place of the item's first word in that text), each once and in order."""
        out = [np.zeros((0, 3), np.int64)]
        for mask, (seed, seed_before, place) in self.seeds.items():
            at, found, before = _seed_hashes(words, hashes, mask)
            low = np.searchsorted(seed, found)
            hit = np.flatnonzero(seed[np.minimum(low, len(seed) - 1)] == found) if len(seed) else low[:0]
            low, at, before, high = low[hit], at[hit], before[hit], np.searchsorted(seed, found[hit], "right")
            # Where the seeds one word before are equal too, that place has led to the same offset.
            skip, skip_end = _equal_range(seed_before, low, high, before)
            for begin, end in ((low, skip), (skip_end, high)):
                count = end - begin
                step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                first = place[np.repeat(begin, count) + step]
                item, text = self.words.text[first], words.text[np.repeat(at, count)]
                offset = np.repeat(at, count) - words.first[text] - (first - self.words.first[item])
                out.append(np.stack([text, item, offset], axis=1))
        rows = np.concatenate(out)
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]]


def _equal_range(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``values[low:high]``, sorted within each such range, the wanted value begins and ends; 0 is never found."""
    ends = []
    for after in (False, True):
        begin, end = low.copy(), high.copy()
        while (open_ := begin < end).any():
            middle = (begin + end) // 2
            value = values[np.minimum(middle, len(values) - 1)]
            right = open_ & ((value <= wanted) if after else (value < wanted))
            begin, end = np.where(right, middle + 1, begin), np.where(open_ & ~right, middle, end)
        ends.append(begin)
    return ends[0], np.where(wanted == 0, ends[0], ends[1])


def _agreement(same: np.ndarray, least: int, percent: int) -> tuple[int, int] | None:
    """(first, end) of the longest stretch of ``least`` or more places that agree enough, trimmed to equal ends."""
    if len(same) < least:
        return None
    total = np.append(0, np.cumsum(same))
    window = total[least:] - total[:-least]
    good = np.flatnonzero(100 * window >= percent * least)
    if not len(good):
        return None
    cut = np.flatnonzero(np.diff(good) > 1)
    first, last = good[np.append(0, cut + 1)], good[np.append(cut, len(good) - 1)] + least
    longest = int(np.argmax(last - first))
    inside = np.flatnonzero(same[first[longest] : last[longest]]) + first[longest]
    return int(inside[0]), int(inside[-1]) + 1


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal) per test item found in a row of ``docs``.

    ``first_word`` counts the document's words (runs of letters and digits)
    from 0. Null and wordless texts are never found. Equal items are each
    reported. No passage is missed at the default ``min_words`` and ``percent``
    or above; below them the seeds may miss some.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (
        f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, "
        "first_word int, n_words int, n_equal int"
    )
    context = docs.sparkSession.sparkContext
    out = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        block = context.broadcast((ids, texts))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = _Items(*block.value)
            for rows in slices(batches):
                found = _found(items, rows, min_words, percent)
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.record_batch(
                    [
                        rows.column("doc_id").take(pa.array(columns[0], pa.int64())),
                        pa.array([items.ids[i] for i in columns[1]], block_kind),
                        *(pa.array(x, pa.int32()) for x in columns[2:]),
                    ],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"],
                )

        block_kind = pa.array(ids).type
        out = out.unionByName(docs.select("doc_id", _lower()).mapInArrow(run, schema))
    return out


def _found(items: _Items, rows: pa.RecordBatch, min_words: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    words, hashes = _read(rows.column("text"))
    hits = items.hits(words, hashes)
    if not len(hits):
        return []
    out = []
    for group in np.split(hits, np.flatnonzero((hits[1:, :2] != hits[:-1, :2]).any(axis=1)) + 1):
        text, item = group[0, :2].tolist()
        own = items.hashes[items.words.first[item] : items.words.first[item + 1]]
        theirs = hashes[words.first[text] : words.first[text + 1]]
        best = _best_stretch(own, theirs, group[:, 2], min(min_words, len(own)), percent)
        if best:
            out.append((text, item, *best))
    return out


def _best_stretch(
    own: np.ndarray, theirs: np.ndarray, offsets: np.ndarray, least: int, percent: int
) -> tuple[int, int, int] | None:
    """(first word, words, equal words) of the stretch with the most equal words, the first of several such."""
    # Any stretch that counts has more equal words than this.
    best, most = None, -(-percent * least // 100) - 1
    lot = max(1, COMPARED // len(own))
    for start in range(0, len(offsets), lot):
        some = offsets[start : start + lot]
        if len(offsets) > 1:
            place = some[:, None] + np.arange(len(own))
            inside = (place >= 0) & (place < len(theirs))
            equal = (inside & (theirs[np.clip(place, 0, len(theirs) - 1)] == own)).sum(axis=1)
        else:
            equal = np.array([len(own)])
        while len(some):
            # No stretch has more equal words than its whole offset.
            more = np.flatnonzero(equal > most)
            if not len(more):
                break
            offset = int(some[more[0]])
            some, equal = some[more[0] + 1 :], equal[more[0] + 1 :]
            first, stop = max(offset, 0), min(offset + len(own), len(theirs))
            same = own[first - offset : stop - offset] == theirs[first:stop]
            stretch = _agreement(same, least, percent)
            if stretch and int(same[slice(*stretch)].sum()) > most:
                begin, end = stretch
                most = int(same[begin:end].sum())
                best = first + begin, end - begin, most
    return best


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    """The items in blocks of at most BLOCK_BYTES of text (or one longer item), read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", _lower()).toLocalIterator():
        if texts and size + len(row.text) * 4 > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text) * 4
    if texts:
        yield ids, texts


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = REMOVE_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of a test item of ``least_words`` or more words."""
    # Ids may be missing or stand for several texts, so rows are told apart by id and text.
    items = benchmark.where(F.regexp_count("text", F.lit(WORD)) >= least_words)
    found = contaminated_passages(docs.select(row_key().alias("doc_id"), "text"), items)
    return keyed(docs).join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")
