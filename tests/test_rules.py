"""Wire rules, node reply triage, the chain walk and fetching, on small made-up inputs.

Every document, reply and chain below is made up for the test.
"""

from __future__ import annotations

import copy
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from utxo_spark.operators import chain as ch
from utxo_spark.operators import flatten as fl
from utxo_spark.operators import walk as wk
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import fetch as fe

H = "ab" * 32
H2 = "cd" * 32
T1 = "11" * 32
T2 = "22" * 32

# A valid block document, made up for the test.
BASE = {
    "hash": H,
    "height": 7,
    "previousblockhash": H2,
    "size": 400,
    "time": 1700000000,
    "confirmations": 3,
    "tx": [
        {
            "txid": T1,
            "hash": T1,
            "hex": "0100",
            "vin": [{"coinbase": "0401", "sequence": 1}],
            "vout": [{"value": 50, "n": 0, "scriptPubKey": {"addresses": ["A"]}}],
        },
        {
            "txid": T2,
            "hash": T2,
            "hex": "0200",
            "vin": [{"txid": T1, "vout": 0, "sequence": 1, "scriptSig": {"hex": "00"}}],
            "vout": [{"value": 0.29, "n": 0, "scriptPubKey": {"type": "nulldata"}}],
        },
    ],
}


def doc(mutate=None) -> str:
    d = copy.deepcopy(BASE)
    if mutate:
        mutate(d)
    return json.dumps(d)


def _set(path, value):
    def go(d):
        target = d
        for p in path[:-1]:
            target = target[p]
        target[path[-1]] = value

    return go


def _drop(path):
    def go(d):
        target = d
        for p in path[:-1]:
            target = target[p]
        del target[path[-1]]

    return go


CASES = [
    ("valid", doc(), None),
    ("truncated", doc()[:-40], "json"),
    ("array", "[" + doc() + "]", "json"),
    ("no time", doc(_drop(["time"])), "missing"),
    ("tx without hex", doc(_drop(["tx", 0, "hex"])), "missing"),
    ("output without scriptPubKey", doc(_drop(["tx", 1, "vout", 0, "scriptPubKey"])), "missing"),
    ("coinbase and txid", doc(_set(["tx", 0, "vin", 0, "txid"], T2)), "input"),
    ("txid without vout", doc(_drop(["tx", 1, "vin", 0, "vout"])), "input"),
    ("unknown input key", doc(_set(["tx", 1, "vin", 0, "extra"], 1)), "input"),
    ("repeated input key", doc().replace('"vout": 0, "sequence"', '"vout": 0, "vout": 0, "sequence"'), "input"),
    ("short hash", doc(_set(["hash"], H[:63])), "hash"),
    ("0x hash", doc(_set(["previousblockhash"], "0x" + H2[2:])), "hash"),
    ("non-hex txid", doc(_set(["tx", 1, "vin", 0, "txid"], "zz" + T1[2:])), "hash"),
    ("null link", doc(_set(["previousblockhash"], None)), "hash"),
    ("odd hex", doc(_set(["tx", 0, "hex"], "010")), "hex"),
    ("odd coinbase", doc(_set(["tx", 0, "vin", 0, "coinbase"], "041")), "hex"),
    ("height past 32 bits", doc(_set(["height"], 4294967296)), "integer"),
    ("fractional size", doc(_set(["size"], 1.5)), "integer"),
    ("quoted input vout", doc(_set(["tx", 1, "vin", 0, "vout"], "0")), "integer"),
    ("quoted amount", doc(_set(["tx", 1, "vout", 0, "value"], "0.29")), "amount"),
    ("negative amount", doc(_set(["tx", 1, "vout", 0, "value"], -1)), "amount"),
    ("nine decimals", doc().replace('"value": 0.29', '"value": 0.123456789'), "amount"),
    ("decimals far behind", doc().replace('"value": 0.29', '"value": 0.29000000000000000001'), "amount"),
    ("zeros far behind", doc().replace('"value": 0.29', '"value": 0.29000000000000000000'), None),
    ("tiny exponent", doc().replace('"value": 0.29', '"value": 1e-20'), "amount"),
    ("one satoshi by exponent", doc().replace('"value": 0.29', '"value": 1e-8'), None),
    ("10^22 coins", doc().replace('"value": 0.29', '"value": 10000000000000000000000'), "amount"),
    ("just below", doc().replace('"value": 0.29', '"value": 9999999999999999999999.99999999'), None),
    ("two objects", doc() + doc(), "json"),
    ("two objects in a list", doc() + "," + doc(), "json"),
    ("trailing text", doc() + " x", "json"),
    ("trailing bracket", doc() + "] {}", "json"),
    ("white space around", "\n " + doc() + "\t\n", None),
    ("null link", doc(_set(["nextblockhash"], None)), "hash"),
    ("null link in an ignored key", doc(_set(["extra"], {"nextblockhash": None})), None),
    ("missing beats hash", doc(lambda d: (d.pop("time"), d.__setitem__("hash", "x"))), "missing"),
    ("input beats integer", doc(lambda d: (d.__setitem__("height", -1), d["tx"][1]["vin"][0].pop("vout"))), "input"),
]


def test_each_rule(spark):
    rows = [(i, datetime(2026, 1, 1, tzinfo=timezone.utc), "peer-a", text) for i, (_, text, _) in enumerate(CASES)]
    docs = spark.createDataFrame(rows, "delivery_id bigint, landed_at timestamp, peer string, doc string")
    got = {r.delivery_id: r.reason for r in bd.quarantine_block_docs(docs).collect()}
    want = {i: why for i, (_, _, why) in enumerate(CASES) if why is not None}
    names = {i: name for i, (name, _, _) in enumerate(CASES)}
    assert {names[i]: got.get(i) for i in names} == {names[i]: want.get(i) for i in names}


def test_large_amounts_reach_the_index(spark):
    text = doc().replace('"value": 50', '"value": 9999999999999999999999.99999999')
    rows = [(1, datetime(2024, 1, 1), "p", text)]
    docs = spark.createDataFrame(rows, "delivery_id long, landed_at timestamp, peer string, doc string")
    outputs = fl.flatten_outputs(bd.decode_typed(docs)).where("value > 29000000")
    assert [int(r.value) for r in outputs.collect()] == [10**30 - 1]
    # Their total is past the range of the column; the block is kept all the same.
    header = fl.block_headers(bd.decode_typed(docs)).first()
    assert (header.transactions_count, header.outputs_total) == (2, None)
    assert bd.read_block_docs(docs).first().tx[0].vout[0].value is None


def test_exact_amounts_and_lower_case(spark):
    text = doc(_set(["hash"], H.upper())).replace('"value": 0.29', '"value": 1e-8').replace('"value": 50', '"value": 20999999.9769')
    docs = spark.createDataFrame([(1, datetime(2026, 1, 1), "p", text)], "delivery_id bigint, landed_at timestamp, peer string, doc string")
    assert bd.quarantine_block_docs(docs).count() == 0
    row = bd.read_block_docs(docs).first()
    assert row.hash == H
    values = [o.value for t in row.tx for o in t.vout]
    assert values == [Decimal("20999999.9769"), Decimal("0.00000001")]
    sats = sorted(int(r.value) for r in fl.flatten_outputs(bd.read_block_docs(docs)).collect())
    assert sats == [1, 2099999997690000]


# Replies of a node, made up for the test.
REPLIES = [
    (1, 5, "getblockhash", 10, None, 200, json.dumps({"result": H, "error": None, "id": 10}), "ok", None, H),
    (2, 5, "getblock", 11, H, 200, json.dumps({"result": {"hash": H.upper()}, "error": None, "id": 11}), "ok", None, H),
    (3, 6, "getblockhash", 12, None, 200, json.dumps({"result": None, "error": {"code": -8, "message": "x"}, "id": 12}), "absent", -8, None),
    (4, 6, "getblock", 13, H2, 200, json.dumps({"result": None, "error": {"code": -5, "message": "x"}, "id": 13}), "absent", -5, None),
    (5, 7, "getblock", 14, H2, 500, json.dumps({"result": None, "error": {"code": -1, "message": "x"}, "id": 14}), "error", -1, None),
    (6, 7, "getblockhash", 15, None, 200, json.dumps({"result": H, "error": None, "id": 99}), "id_mismatch", None, None),
    (7, 7, "getblockhash", 16, None, 200, json.dumps({"result": None, "error": None, "id": 16}), "empty", None, None),
    (8, 7, "getblock", 17, H, 200, '{"result": {"hash": "', "malformed", None, None),
    (9, 8, "getblock", 18, H, 200, json.dumps({"result": {"hash": H2}, "error": None, "id": 18}), "hash_mismatch", None, None),
    (10, 8, "rest_block", None, H, 404, "not found", "absent", None, None),
    (11, 8, "rest_block", None, H, 503, "", "error", None, None),
    (12, 9, "rest_block", None, H, 200, "<html>", "malformed", None, None),
    (13, 9, "rest_block", None, H, 200, json.dumps({"hash": H2}), "hash_mismatch", None, None),
    (14, 9, "rest_block", None, H, 200, json.dumps({"hash": H}), "ok", None, H),
]


def test_chain_walk_stops_at_gap_and_skips_stale(spark):
    def h(n, fork=""):
        return f"{n:02d}{fork}".ljust(64, "0")

    t0 = datetime(2026, 1, 1)
    # heights 0..6 with a stale block at 5 and no block at 2; made up for the test
    rows = [(h(n), n, h(n - 1) if n else None, t0 + timedelta(minutes=n), n) for n in [0, 1, 3, 4, 5, 6]]
    rows.append((h(5, "f"), 5, h(4), t0 + timedelta(minutes=9), 50))
    blocks = spark.createDataFrame(rows, "hash string, height bigint, prev_hash string, landed_at timestamp, delivery_id bigint")
    walk = [(r.depth, r.height, r.hash) for r in wk.main_chain_walk(blocks).orderBy("depth").collect()]
    assert walk == [(0, 6, h(6)), (1, 5, h(5)), (2, 4, h(4)), (3, 3, h(3))]


class RecordedNode(fe.Transport):
    """A node answering from a dict of made-up blocks."""

    def __init__(self, blocks: dict[int, dict]):
        self.blocks = blocks

    def call(self, method, params, request_id):
        if method == "getblockhash":
            b = self.blocks.get(params[0])
            if b is None:
                return 200, json.dumps({"result": None, "error": {"code": -8, "message": "out of range"}, "id": request_id})
            return 200, json.dumps({"result": b["hash"], "error": None, "id": request_id})
        for b in self.blocks.values():
            if b["hash"] == params[0]:
                return 200, json.dumps({"result": b, "error": None, "id": request_id})
        return 200, json.dumps({"result": None, "error": {"code": -5, "message": "not found"}, "id": request_id})


def test_tip_and_identity(spark):
    t0 = datetime(2026, 1, 1)
    readings = spark.createDataFrame(
        [(1, "n1", t0, 10, "a"), (2, "n1", t0 + timedelta(hours=1), 12, None), (2, "n1", t0 + timedelta(hours=1), 12, None),
         (3, "n2", t0, 2, "b")],
        "reading_id bigint, node string, read_at timestamp, tip_height bigint, tip_hash string",
    )
    got = {r.node: (r.tip_height, r.stable_height) for r in ch.current_tip(readings).collect()}
    assert got == {"n1": (12, 9), "n2": (2, None)}
    targets = spark.createDataFrame(
        [("a", "bitcoin", "main", 1, 0, "created"), ("b", "Bitcoin", "main", 1, 0, "created"),
         ("c", "bitcoin", "main ", 1, 0, "created"), ("d", "bitcoin", "main", 0, 0, "created"),
         ("e", "bitcoin", "main", 1, 5, "created"), ("f", "x", "y", 9, 9, None)],
        "target string, coin string, chain string, version smallint, start_height bigint, stage string",
    )
    got = {r.target: (r.accepted, r.reason) for r in ch.index_identity_check(targets).collect()}
    assert got == {
        "a": (True, "ok"), "b": (False, "coin"), "c": (False, "chain"), "d": (False, "version"),
        "e": (False, "start_height"), "f": (True, "new"),
    }


@pytest.mark.parametrize("k", [1, 5, 9])
def test_kth_smallest(spark, k):
    from utxo_spark.operators.order import kth_smallest

    df = spark.createDataFrame([(v,) for v in [50, 3, 9000, 7, 7, 12, 4100, 1, 8]], "height bigint")
    assert kth_smallest(df, "height", k, bucket_width=16) == sorted([50, 3, 9000, 7, 7, 12, 4100, 1, 8])[k - 1]
