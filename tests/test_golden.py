"""A three-block chain whose every expected row is worked out by hand.

Heights 0..2; amounts in satoshi; a label's txid is the SHA-256 of the label.

    0  c0  coinbase          -> 5000 [A]
    1  c1  coinbase          -> 5000 [B]
    1  t1  c0:0              -> 3000 [B]; 1990 [A]; 0 (no address list)
    2  c2  coinbase          -> 5000 [F]
    2  t2  t1:0, c1:0        -> 7000 [C, D]; 900 [E, E]
    2  t3  t2:0              -> 1 [A]; 6990 [C]
    2  t4  zz:0 (unknown)    -> 500 [A]
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from utxo_spark.operators import chain as ch
from utxo_spark.plans import maintain as mt
from utxo_spark.plans.index import Ledger
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import store as st


def txid(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()


def coins(sat: int) -> Decimal:
    return Decimal(sat) / Decimal(10**8)


def out(sat: int, *addresses):
    spk = {"type": "pubkeyhash"}
    if addresses:
        spk["addresses"] = list(addresses)
    return {"value": coins(sat), "n": 0, "scriptPubKey": spk}


def tx(label: str, vin, vout):
    return {"txid": txid(label), "hash": txid("w" + label), "hex": "0200", "vin": vin, "vout": vout}


def cb(h: int):
    return [{"coinbase": f"{h:02x}", "sequence": 1}]


def spend(label: str, n: int):
    return {"txid": txid(label), "vout": n, "sequence": 1}


CHAIN = [
    [tx("c0", cb(0), [out(5000, "A")])],
    [tx("c1", cb(1), [out(5000, "B")]), tx("t1", [spend("c0", 0)], [out(3000, "B"), out(1990, "A"), out(0)])],
    [
        tx("c2", cb(2), [out(5000, "F")]),
        tx("t2", [spend("t1", 0), spend("c1", 0)], [out(7000, "C", "D"), out(900, "E", "E")]),
        tx("t3", [spend("t2", 0)], [out(1, "A"), out(6990, "C")]),
        tx("t4", [spend("zz", 0)], [out(500, "A")]),
    ],
]


def block_hash(h: int) -> str:
    return txid(f"blk:{h}")


def _number_amounts(doc: str) -> str:
    """json.dumps writes Decimals as strings; the wire carries them as numbers."""
    parsed = json.loads(doc)
    for t in parsed["tx"]:
        for o in t["vout"]:
            o["value"] = "@@" + str(o["value"]) + "@@"
    return json.dumps(parsed).replace('"@@', "").replace('@@"', "")


@pytest.fixture(scope="module")
def docs(spark):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for h, txs in enumerate(CHAIN):
        doc = {"hash": block_hash(h), "height": h, "size": 300, "time": 1231006505 + 600 * h, "tx": txs}
        if h > 0:
            doc["previousblockhash"] = block_hash(h - 1)
        text = json.dumps(doc, default=str)
        rows.append((h, base + timedelta(minutes=h), "peer-a", _number_amounts(text)))
    return spark.createDataFrame(rows, "delivery_id bigint, landed_at timestamp, peer string, doc string")


@pytest.fixture(scope="module")
def led(docs):
    return Ledger.from_docs(docs)


def test_nothing_quarantined(docs):
    assert bd.quarantine_block_docs(docs).count() == 0


def test_spends_shape(led):
    rows = led.spends.collect()
    assert len(rows) == 15
    pairs = [r for r in rows if r.input_txid and r.output_txid]
    unspent = [r for r in rows if r.input_txid is None]
    lone = [r for r in rows if r.output_txid is None]
    assert (len(pairs), len(unspent), len(lone)) == (4, 7, 4)


def test_block_totals(led):
    got = {r.height: (int(r.inputs_total), int(r.outputs_total), r.next_hash) for r in led.blocks.collect()}
    assert got == {
        0: (0, 5000, block_hash(1)),
        1: (5000, 9990, block_hash(2)),
        2: (15000, 20391, None),
    }


def test_history(led):
    got = {(r.address, r.txid): (int(r.received), int(r.sent)) for r in led.history.collect()}
    t = txid
    assert got == {
        ("A", t("c0")): (5000, 0),
        ("A", t("t1")): (1990, 5000),
        ("A", t("t3")): (1, 0),
        ("A", t("t4")): (500, 0),
        ("B", t("c1")): (5000, 0),
        ("B", t("t1")): (3000, 0),
        ("B", t("t2")): (0, 8000),
        ("C", t("t2")): (7000, 0),
        ("C", t("t3")): (6990, 7000),
        ("D", t("t2")): (7000, 0),
        ("D", t("t3")): (0, 7000),
        ("E", t("t2")): (1800, 0),
        ("F", t("c2")): (5000, 0),
    }


def test_unspent(led):
    got = Counter((r.address, r.txid, r.vout) for r in led.unspent.collect())
    t = txid
    assert got == Counter(
        [("A", t("t1"), 1), ("A", t("t3"), 0), ("A", t("t4"), 0), ("C", t("t3"), 1),
         ("E", t("t2"), 1), ("E", t("t2"), 1), ("F", t("c2"), 0)]
    )


def test_stats(led):
    got = {
        r.address: (r.count_history_confirmed, r.count_unspent_confirmed, int(r.received_confirmed), int(r.sent_confirmed))
        for r in led.stats.collect()
    }
    assert got == {
        "A": (4, 3, 7491, 5000),
        "B": (3, 0, 8000, 8000),
        "C": (2, 1, 13990, 7000),
        "D": (2, 0, 7000, 7000),
        "E": (1, 2, 1800, 0),
        "F": (1, 1, 5000, 0),
    }


def test_rollback_from_height_two(spark, led):
    after = mt.rollback_tables(st.staged(spark, led.tables(), "golden"), 2)
    stats = {
        r.address: (r.count_history_confirmed, r.count_unspent_confirmed, int(r.received_confirmed), int(r.sent_confirmed))
        for r in after["stats"].collect()
    }
    assert stats == {"A": (2, 1, 6990, 5000), "B": (2, 2, 8000, 0)}
    top = after["blocks"].where("height = 1").first()
    assert top.next_hash is None


def test_gaps_and_plan(spark, led):
    stored = spark.createDataFrame([(2,), (3,), (6,)], "height bigint")
    assert sorted(r.height for r in ch.missing_heights(spark, stored, 0).collect()) == [0, 1, 4, 5]
    plan = {(r.height, r.reason) for r in ch.sync_plan(spark, stored, tip=12, start=0).collect()}
    assert plan == {(0, "gap"), (1, "gap"), (4, "gap"), (5, "gap"), (7, "new"), (8, "new"), (9, "new")}
    empty = spark.createDataFrame([], "height bigint")
    assert ch.missing_heights(spark, empty, 0).count() == 0
    assert ch.sync_plan(spark, empty, tip=2, start=0).count() == 0
    assert ch.best_block(empty.withColumn("hash", F.lit("x"))).count() == 0


def test_append_rejects_missing_and_wrong_parents(spark):
    stored = spark.createDataFrame([(0, block_hash(0)), (1, block_hash(1))], "height int, hash string")
    offered = spark.createDataFrame(
        [(2, block_hash(2), block_hash(1)), (3, block_hash(3), block_hash(2)), (4, block_hash(4), "f" * 64),
         (5, block_hash(5), block_hash(4))],
        "height bigint, hash string, prev_hash string",
    )
    got = {r.height: r.outcome for r in mt.append_outcomes(stored, offered).collect()}
    assert got == {2: "appended", 3: "appended", 4: "wrong_parent", 5: "missing_parent"}
    gap = spark.createDataFrame([(3, block_hash(3), block_hash(2))], "height bigint, hash string, prev_hash string")
    assert {r.outcome for r in mt.append_outcomes(stored, gap).collect()} == {"missing_parent"}
