"""The Merkle manifest against a plain version with hashlib."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from utxo_spark.llm import manifest, sha256

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at int, tree string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _row(row):
    parts = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row]
    return _sha("".join(parts))


def _fold(nodes, i, changed):
    """(root, siblings of node i from below, root with node i changed)."""
    siblings = ""
    while len(nodes) > 1:
        start = i // 16 * 16
        run = nodes[start : start + 16]
        siblings += "".join(run[: i - start] + run[i - start + 1 :])
        run[i - start] = changed
        changed = _sha("".join(run))
        nodes = [_sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        i //= 16
    return nodes[0], siblings, changed


def _lower(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {}
    for source in sources:
        own = [(r[0], _row(r[:5]), _row((*r[:4], _lower(r[4])))) for r in rows if r[1] == source]
        leaves[source] = sorted(own, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    subroots = [_fold([x[1] for x in leaves[s]], 0, "")[0] for s in sources]
    out = []
    for n, source in enumerate(sources):
        for i, (doc_id, leaf, changed) in enumerate(leaves[source]):
            subroot, below, now = _fold([x[1] for x in leaves[source]], i, changed)
            root, above, now = _fold(subroots, n, now)
            out.append((doc_id, leaf, subroot, root, _sha(below + above), now, now == root))
    return sorted(out, key=str)


def _found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lower = F.translate("text", manifest.CAPITALS, manifest.CAPITALS.lower())
    leaves = docs.select("source", "doc_id", manifest.row_digest().alias("digest"), manifest.row_digest(text=lower).alias("changed"))
    return sorted(map(tuple, manifest.verified(leaves).collect()), key=str)


def test_states_are_those_of_sha256():
    digests = [_sha(str(i)) for i in range(30)]
    blocks = sha256.hex_blocks(np.frombuffer("".join(digests).encode(), np.uint8))
    state = np.repeat(sha256.START[:, None], 10, 1)
    for part in range(3):
        kept = sha256.packed(state)
        state = sha256.compressed(sha256.unpacked(kept), blocks[:, part::3])
    text = bytes(sha256.to_hex(sha256.ended(state, np.full(10, 3)))).decode()
    assert text == "".join(_sha("".join(digests[i : i + 3])) for i in range(0, 30, 3))


def test_equals_a_plain_tree(spark):
    rng = random.Random(2)
    sizes = {"hot": 600, None: 1, "": 16, "a": 17, "é": 33, "Z": 2} | {f"s{i}": 1 for i in range(20)}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = "".join(rng.choices("abC ß\n", k=rng.randint(0, 9)))
            rows.append((len(rows), source, rng.choice(["en", None]), len(text), text, 1, "x"))
    rows += [rows[3], (None, "hot", None, None, None, None, None), (None, "hot", None, None, "No id", None, None)]
    rng.shuffle(rows)
    got = _found(spark, rows)
    assert got == _expected(rows)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 2])
def test_small_tables(spark, n):
    rows = [(i, "s", "en", 1, "A", 1, "x") for i in range(n)]
    assert _found(spark, rows) == _expected(rows)
