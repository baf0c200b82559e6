"""Reported payments against a row-by-row version, whatever the batches and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from tests import model
from tests.test_streaming import _land
from utxo_spark import jobs
from utxo_spark.streaming import deposits as dp
from utxo_spark.streaming import ingest as ig


def _expected(rows, watched):
    accepted = model.accepted(rows)
    kept = {h for h, _, _ in model.canonical(accepted).values()}
    blocks = {model.lower(a["block"]["hash"]): a["block"] for a in accepted.values()}
    top = max(b["height"] for b in blocks.values())
    out = {}
    for name, block in blocks.items():
        status = "reversed" if name not in kept else "settled" if block["height"] <= top - 3 else "pending"
        for i, tx in enumerate(block["tx"]):
            txid = model.lower(tx.get("txid") or tx["hash"])
            for vout, o in enumerate(tx["vout"]):
                for address, n in Counter((o["scriptPubKey"] or {}).get("addresses") or []).items():
                    if address in watched:
                        out[address, block["height"], name, i, txid, vout] = (n * model.sat(o["value"]), status)
    return out


def _by_payment(rows):
    found = {tuple(r[:6]): (int(r.value), r.status) for r in rows}
    assert len(found) == len(rows)
    return found


def test_each_change_is_reported_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    rows = pq.read_table(os.path.join(root, "block_docs.parquet")).to_pylist()
    rows.sort(key=lambda r: (r["landed_at"], r["delivery_id"]))
    watched = dp.watched_addresses(jobs.lookup_keys(spark, root))
    expected = _expected(rows, {r.address for r in watched.collect()})
    assert {"settled", "reversed"} <= {status for _, status in expected.values()}

    landing, state_path = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    half = len(rows) // 2
    _land(rows, landing, 0, half, 2)
    dp.stream_deposits(spark, ig.doc_stream(spark, landing, max_files=1), watched, state_path)
    _land(rows + rows[:5], landing, half, len(rows) + 5, 2)
    state = dp.stream_deposits(spark, ig.doc_stream(spark, landing, max_files=1), watched, state_path)
    assert _by_payment(dp.deposits(state).collect()) == expected

    reported = {}
    for r in sorted(dp.reports(state).collect(), key=lambda r: r.batch):
        key = (r.address, r.height, r.block_hash, r.tx_index, r.txid, r.vout)
        assert reported.get(key, (None, None))[1] != r.status
        reported[key] = (int(r.value), r.status)
    assert reported == expected

    # The last batch again, as after a restart before its end was noted.
    before = Counter(dp.reports(state).collect())
    last = max(r.batch for r in before)
    dp._report(state, watched, last)
    assert Counter(dp.reports(state).collect()) == before
    assert _by_payment(jobs.stream_deposits(spark, root).collect()) == expected
