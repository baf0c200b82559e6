"""Signatures under which every two word-shingle sets that are similar enough meet.

Two sets r and s with a Jaccard similarity of t or more differ in at most
H = (1 - t) / (1 + t) * (|r| + |s|) elements. The universe of shingles is
hashed into m segments, which cuts each set into m subsets; the H differences
fall somewhere among them. A segment used as it is ("exact") shows itself equal
in both sets unless a difference falls into it. A segment used with its
one-deletion neighbourhood (the subset and every subset that lacks one element)
still meets after one difference and is hidden only by a second. So a set whose
segments together bear more than H differences meets every similar set in some
segment.

The number of segments and their kind are chosen for each band of set sizes by
``allocate``, which weighs the signatures written against the unrelated sets
that small subsets would bring together. A set is written in its own band and,
if a similar set can lie in the next band, in that band too.

Larger sets are written with some more segments than that, so that two similar
sets meet several times and a single chance meeting can be told from them.

Empty subsets mean nothing and are never written. A set that is left with too
few segments for its H (a matter of a few short texts) is also written under
the next of a series of independent segmentations, until one bears enough:
whichever of two similar sets bears enough first finds the other, which was
written there as well.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from utxo_spark.llm.words import LOWER, Words, find_words, mix, run_hashes, word_hashes

# Chance that one shingle of a set is also in an unrelated set, and what it
# costs to compare two sets, counted in written signatures.
SHARED = 0.1
COMPARE = 100.0
# Sets of at least this size share more than one signature with a similar set.
FEW = 64
# One more for so many differences that the two may have.
SPARE = 8
# A set is in band b if its size is from 2**b to 2**(b + 1) - 1.
_ODD = np.uint64(0x9E3779B97F4A7C15)


def most_differences(size: np.ndarray, partner: np.ndarray, percent: int) -> np.ndarray:
    """Elements in which two sets of these sizes can differ at a similarity of ``percent`` or more."""
    return (100 - percent) * (size + partner) // (100 + percent)


@lru_cache(None)
def allocate(band: int, percent: int) -> tuple[int, bool]:
    """(number of segments, whether they are used with one-deletion neighbourhoods) of a band."""
    top = 2 ** (band + 1) - 1
    need = int(most_differences(top, top, percent)) + 1
    typical = 0.75 * top

    def cost(segments: int, deletions: bool) -> float:
        subset = typical / segments
        used = min(need, segments)
        if deletions:
            return segments * ((1 + subset) + COMPARE * (1 + subset) * SHARED ** max(subset - 1, 0))
        return used * (1 + COMPARE * SHARED**subset)

    plans = [(max(1, -(-need // 2)), True), (need + need * 2 // 5, False)]
    if top >= FEW:
        return plans[1]
    return min(plans, key=lambda plan: cost(*plan)) if need > 1 else (1, False)


def shingle_sets(texts, length: int, case: np.ndarray = LOWER) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, shingles, text of each shingle): the distinct shingles of at most 1024 texts, sorted within each text.

    A shingle is named by 54 bits. A text with fewer words than ``length`` has
    its whole word sequence as its one shingle; one without words has none.
    """
    words = find_words(texts)
    hashes, count = word_hashes(words, case), words.count
    keys = []
    for n in range(1, length + 1):
        last = words.first[1:] - n + 1  # starts of runs of n words lie before this
        starts = np.where(count == n, words.first[:-1], last) if n < length else words.first[:-1]
        size = np.maximum(last - starts, 0)
        if not size.sum():
            continue
        text = np.repeat(np.arange(len(size)), size)
        at = np.arange(int(size.sum())) + np.repeat(starts - np.cumsum(size) + size, size)
        run = run_hashes(hashes, n)[at] + np.uint64(n if n < length else 0)
        keys.append((text.astype(np.uint64) << np.uint64(54)) | (mix(run) >> np.uint64(10)))
    if not keys:
        return words, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key = np.sort(np.concatenate(keys))
    key = key[np.append(True, key[1:] != key[:-1])]
    return words, key & np.uint64((1 << 54) - 1), (key >> np.uint64(54)).astype(np.int64)


def signatures(shingle: np.ndarray, text: np.ndarray, texts: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, text) of every set that could be similar to a different one."""
    size = np.bincount(text, minlength=texts)
    band = np.frexp(np.maximum(size, 1))[1] - 1
    out = []
    for up in (0, 1):
        low = 2 ** (band + up)
        largest = np.minimum(size * 100 // percent, 2 * low - 1)
        differ = most_differences(size, largest, percent)
        now = (size > 0) & (largest >= low) & (differ > 0)
        for b in np.unique(band[now]):
            out += _of_band(shingle, text, now & (band == b), differ, int(b) + up, percent)
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def _of_band(shingle, text, chosen, differ, band, percent) -> list[tuple[np.ndarray, np.ndarray]]:
    segments, deletions = allocate(band, percent)
    needed = differ + (1 if 2 ** (band + 1) <= FEW else 1 + differ // SPARE)
    out, salt = [], 0
    while chosen.any():
        own = chosen[text]
        element, of = shingle[own], text[own]
        row = np.cumsum(chosen) - 1
        spread = mix(element + np.uint64((int(_ODD) * (salt * 64 + band + 1)) % 2**64))
        part = row[of] * segments + ((spread >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        cells = int(chosen.sum()) * segments
        count = np.bincount(part, minlength=cells)
        total = np.zeros(cells, np.uint64)
        np.add.at(total, part, spread)
        full = np.flatnonzero(count)
        who = np.flatnonzero(chosen)[full // segments]
        # The segment's number makes equal subsets of different segments differ.
        name = mix(total + (np.arange(cells, dtype=np.uint64) % np.uint64(segments) + np.uint64(1)) * _ODD)
        bears = np.bincount(who, np.minimum(count[full], 1 + deletions), len(chosen)).astype(np.int64)
        if deletions:
            out.append((name[full], who))
            less = mix(total[part] - spread + (part.astype(np.uint64) % np.uint64(segments) + np.uint64(1)) * _ODD)
            more = count[part] > 1
            out.append((less[more], of[more]))
        else:
            # At most differ segments are unequal, so the first differ + n of both
            # sets in one common order share n segments; large subsets come first,
            # as they bring the fewest unrelated sets together.
            order = np.lexsort((name[full], -count[full], who))
            who, chosen_name = who[order], name[full][order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            keep = rank < needed[who]
            out.append((chosen_name[keep], who[keep]))
        chosen = chosen & (bears < needed)
        salt += 1
    return out
