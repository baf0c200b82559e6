"""Unconfirmed transactions against a row-by-row version, and on chains made up by hand."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from tests import model
from utxo_spark import jobs

BLOCK = {"hash": "0" * 64, "height": 0, "size": 0, "time": 0}


def _transactions(rows):
    """txid -> (first_seen, sightings, tx), and the reasons of faulty sightings."""
    faulty, seen = {}, defaultdict(dict)
    for r in rows:
        tx = model.parse(r["doc"])
        why = "json" if tx is None else model.reason(f'{json.dumps(BLOCK)[:-1]}, "tx": [{r["doc"]}]}}')
        if why:
            faulty[r["sighting_id"]] = why
        else:
            seen[model.lower(tx.get("txid") or tx["hash"])][r["sighting_id"]] = (r["seen_at"], r["sighting_id"], tx)
    return {txid: (min(s.values(), key=lambda x: x[:2]), len(s)) for txid, s in seen.items()}, faulty


def _outpoints(tx):
    return {(model.lower(i["txid"]), i["vout"]) for i in tx["vin"] if "txid" in i}


def _triage(found, txids, spent):
    status = {}
    for txid, ((_, _, tx), _) in found.items():
        if txid in txids:
            status[txid] = "confirmed"
        elif _outpoints(tx) & spent:
            status[txid] = "double_spend"
    last = {}
    for txid, ((seen, _, tx), _) in found.items():
        if txid not in status:
            for out in _outpoints(tx):
                last[out] = max(last.get(out, (seen, txid)), (seen, txid))
    for txid, ((seen, _, tx), _) in found.items():
        if txid not in status and any(last[out] > (seen, txid) for out in _outpoints(tx)):
            status[txid] = "replaced"
    while True:
        gone = {txid for txid, s in status.items() if s != "confirmed"}
        more = {t for t, ((_, _, tx), _) in found.items() if t not in status and {out[0] for out in _outpoints(tx)} & gone}
        if not more:
            return {txid: status.get(txid, "live") for txid in found}
        status |= dict.fromkeys(more, "orphaned")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/block_docs.parquet").collect()]
    accepted = model.accepted(rows)
    blocks = [accepted[i]["block"] for _, i, _ in model.canonical(accepted).values()]
    found, faulty = _transactions([r.asDict() for r in spark.read.parquet(f"{root}/mempool_docs.parquet").collect()])
    txs = [tx for b in blocks for tx in b["tx"]]
    status = _triage(found, {model.lower(t.get("txid") or t["hash"]) for t in txs}, {o for t in txs for o in _outpoints(t)})
    return root, blocks, found, faulty, status


def test_stats_with_unconfirmed_equal_plain_version(spark, case):
    root, blocks, found, _, status = case
    live = [{"height": None, "time": first[0], "tx": [first[2]]} for txid, (first, _) in found.items() if status[txid] == "live"]
    built = model.build(blocks + live)
    expected = defaultdict(lambda: [0] * 8)
    for (address, height, _), h in built["history"].items():
        late = height is None
        for i, n in ((0, 1), (4, h["received"]), (6, h["sent"])):
            expected[address][i + late] += n
    for address, height, *_ in built["unspent"]:
        expected[address][2 + (height is None)] += 1
    got = {r.address: [int(x) for x in r[1:]] for r in jobs.index_mempool(spark, root).collect()}
    assert got == dict(expected)
