"""The Spark index against the row-by-row model on small landed tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import model
from utxo_spark import jobs

FOLDERS = ["sf0.001", "odd"]


def _rows(folder: str):
    return pq.read_table(os.path.join(folder, "block_docs.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = _rows(folder)
    acc = model.accepted(rows)
    canon = model.canonical(acc)
    blocks = [acc[did]["block"] for (_, did, _) in canon.values()]
    return folder, rows, acc, canon, model.build(blocks)


def test_quarantine_reasons(spark, case):
    folder, rows, *_ = case
    got = {r.delivery_id: r.reason for r in jobs.quarantine_block_docs(spark, folder).collect()}
    assert got == model.quarantine(rows)


def test_read_block_docs_keeps_every_accepted_delivery_once(spark, case):
    folder, _, acc, *_ = case
    got = [r.delivery_id for r in jobs.read_block_docs(spark, folder).select("delivery_id").collect()]
    assert sorted(got) == sorted(acc)


def test_canonical_choice(spark, case):
    folder, _, _, canon, _ = case
    got = {r.height: (r.hash, r.delivery_id) for r in jobs.canonical_blocks(spark, folder).collect()}
    assert got == {h: (v[0], v[1]) for h, v in canon.items()}


def test_flattened_tables(spark, case):
    folder, *_, built = case
    txs = Counter((r.block_height, r["index"], r.txid, r.inputs_count, r.outputs_count, int(r.outputs_total))
                  for r in jobs.flatten_transactions(spark, folder).collect())
    want = Counter((t["block_height"], t["index"], t["txid"], t["inputs_count"], t["outputs_count"], t["outputs_total"])
                   for t in built["txs"])
    assert txs == want
    outs = Counter((r.block_height, r.txid, r.vout, int(r.value), tuple(r.addresses) if r.addresses is not None else None)
                   for r in jobs.flatten_outputs(spark, folder).collect())
    want = Counter((o["block_height"], o["txid"], o["vout"], o["value"],
                    tuple(o["addresses"]) if o["addresses"] is not None else None) for o in built["outputs"])
    assert outs == want
    ins = Counter((r.block_height, r.txid, r.vin, r.coinbase.hex() if r.coinbase is not None else None,
                   r.output_txid, r.output_vout) for r in jobs.flatten_inputs(spark, folder).collect())
    want = Counter((i["block_height"], i["txid"], i["vin"], i["coinbase"], i["output_txid"], i["output_vout"])
                   for i in built["inputs"])
    assert ins == want


def test_spend_link(spark, case):
    folder, *_, built = case
    got = Counter((r.input_block_height, r.input_txid, r.input_vin, r.output_block_height, r.output_txid,
                   r.output_vout, None if r.value is None else int(r.value))
                  for r in jobs.link_spends(spark, folder).collect())
    want = Counter()
    for i, o in built["spends"]:
        want[(i and i["block_height"], i and i["txid"], i and i["vin"], o and o["block_height"], o and o["txid"],
              o and o["vout"], o and o["value"])] += 1
    assert got == want


def test_transaction_and_block_totals(spark, case):
    folder, *_, built = case
    got = {(r.block_height, r.txid): int(r.inputs_total) for r in jobs.transaction_totals(spark, folder).collect()}
    want = {(t["block_height"], t["txid"]): built["inputs_total"].get((t["block_height"], t["txid"]), 0)
            for t in built["txs"]}
    assert got == want
    per_block = Counter()
    for (h, _), v in want.items():
        per_block[h] += v
    blocks = {r.height: int(r.inputs_total) for r in jobs.block_totals(spark, folder).collect()}
    assert blocks == {h: per_block.get(h, 0) for h in blocks}


def test_history_unspent_and_stats(spark, case):
    folder, *_, built = case
    hist = {(r.address, r.block_height, r.txid): (r.tx_index, int(r.received), int(r.sent))
            for r in jobs.address_history(spark, folder).collect()}
    want = {k: (v["tx_index"], v["received"], v["sent"]) for k, v in built["history"].items()}
    assert hist == want
    uns = Counter((r.address, r.block_height, r.txid, r.vout, int(r.value))
                  for r in jobs.address_unspent(spark, folder).collect())
    assert uns == Counter(built["unspent"])
    stats = {r.address: (r.count_history_confirmed, r.count_unspent_confirmed, int(r.received_confirmed),
                         int(r.sent_confirmed), r.count_history_unconfirmed, r.count_unspent_unconfirmed)
             for r in jobs.address_stats(spark, folder).collect()}
    assert stats == {a: (s[0], s[1], s[2], s[3], 0, 0) for a, s in built["stats"].items()}


def test_unspent_age_profile(spark, case):
    folder, _, _, canon, built = case
    best = max(canon)
    bands = [0, 6, 144, 1008, 4320, 52560]
    want = Counter()
    value = Counter()
    for i, o in built["spends"]:
        if i is None:
            low = max(b for b in bands if best - o["block_height"] >= b)
            want[low] += 1
            value[low] += o["value"]
    got = {r.min_age: (r.outputs, int(r.value)) for r in jobs.unspent_age_profile(spark, folder).collect()}
    assert got == {k: (want[k], value[k]) for k in want}


def test_peer_landing_delay(spark, case):
    folder, _, acc, canon, _ = case
    per_peer = {}
    for height, (_, did, landed) in canon.items():
        a = acc[did]
        delay = landed.timestamp() - a["block"]["time"]
        per_peer.setdefault(a["peer"], []).append(delay)
    got = {r.peer: (r.blocks, r.max_delay_s) for r in jobs.peer_landing_delay(spark, folder).collect()}
    assert set(got) == set(per_peer)
    for peer, delays in per_peer.items():
        assert got[peer][0] == len(delays)
        assert abs(got[peer][1] - max(delays)) < 1e-3


def test_largest_transactions(spark, case):
    folder, *_, built = case
    from datetime import datetime, timezone

    by_day = {}
    for t in built["txs"]:
        day = datetime.fromtimestamp(t["time"], tz=timezone.utc).date()
        by_day.setdefault(day, []).append(t)
    want = set()
    for day, txs in by_day.items():
        txs.sort(key=lambda t: (-t["outputs_total"], t["block_height"], t["index"]))
        for rank, t in enumerate(txs[:3], start=1):
            want.add((day, rank, t["block_height"], t["index"], t["outputs_total"]))
    got = {(r.day, r.rank, r.block_height, r["index"], int(r.outputs_total))
           for r in jobs.largest_transactions(spark, folder, k=3).collect()}
    assert got == want


def test_richest_addresses_and_shares(spark, case):
    folder, *_, built = case
    balance = Counter()
    for a, *_, value in built["unspent"]:
        balance[a] += value
    for a in built["stats"]:
        balance.setdefault(a, 0)
    total = sum(balance.values())
    ranked = sorted(balance.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["rank"], r.address, int(r.balance), r.share) for r in jobs.richest_addresses(spark, folder).orderBy("rank").collect()]
    assert [(g[0], g[1], g[2]) for g in got] == [(i + 1, a, b) for i, (a, b) in enumerate(ranked)]
    for (_, _, b, share), (_, want_b) in zip(got, ranked):
        assert share == pytest.approx(want_b / total) if total else share is None


def test_coinbase_payees(spark, case):
    folder, _, _, canon, built = case
    blocks, reward = {}, Counter()
    for o in built["outputs"]:
        if o["tx_index"] == 0:
            for a in o["addresses"] or []:
                blocks.setdefault(a, set()).add(o["block_height"])
                reward[a] += o["value"]
    got = {r.address: (r.blocks, int(r.reward), r.block_share) for r in jobs.coinbase_payees(spark, folder).collect()}
    assert {a: (g[0], g[1]) for a, g in got.items()} == {a: (len(h), reward[a]) for a, h in blocks.items()}
    for a, g in got.items():
        assert g[2] == pytest.approx(len(blocks[a]) / len(canon))


def test_approximations_meet_their_bounds(spark, case):
    folder, *_, built = case
    listings = Counter(a for o in built["outputs"] for a in (o["addresses"] or []))
    n = sum(listings.values())
    distinct = jobs.approx_distinct_addresses(spark, folder).first().distinct_addresses
    assert abs(distinct - len(listings)) <= 0.02 * len(listings)
    heavy = {r.address: r.listings for r in jobs.approx_top_receivers(spark, folder).collect()}
    assert {a for a, c in listings.items() if c >= 0.01 * n} <= set(heavy)
    assert all(listings[a] >= 0.005 * n and abs(c - listings[a]) <= 0.001 * n for a, c in heavy.items())
    values = sorted(o["value"] for o in built["outputs"])
    m = len(values)
    for r in jobs.approx_output_value_quantiles(spark, folder).collect():
        v = int(r.value)
        assert v in values
        lo, hi = values.index(v), m - 1 - values[::-1].index(v)
        assert lo - 0.01 * m <= r.q * m <= hi + 1 + 0.01 * m


def test_address_clusters_match_union_find(spark, case):
    folder, *_, built = case
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    per_tx = {}
    for i, o in built["spends"]:
        if i is not None and o is not None:
            per_tx.setdefault((i["block_height"], i["txid"]), set()).update(o["addresses"] or [])
    for addresses in per_tx.values():
        for a in addresses:
            parent.setdefault(a, a)
        first = min(addresses) if addresses else None
        for a in addresses:
            ra, rb = find(a), find(first)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), set()).add(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.address: (r.cluster, r.cluster_size) for r in jobs.address_clusters(spark, folder).collect()}
    assert got == want


def test_transaction_fees(spark, case):
    folder, *_, built = case
    resolved_vins = Counter()
    for i, o in built["spends"]:
        if i is not None and o is not None:
            resolved_vins[(i["block_height"], i["txid"], i["vin"])] += 1
    coinbase = {(i["block_height"], i["txid"]) for i in built["inputs"] if i["coinbase"] is not None}
    vins = Counter((i["block_height"], i["txid"]) for i in built["inputs"])
    resolved = Counter((h, t) for (h, t, _v) in resolved_vins)
    want = {}
    for t in built["txs"]:
        key = (t["block_height"], t["txid"])
        if key in coinbase or resolved[key] != vins[key]:
            continue
        want[(t["block_height"], t["index"])] = built["inputs_total"].get(key, 0) - t["outputs_total"]
    got = {(r.block_height, r["index"]): int(r.fee) for r in jobs.transaction_fees(spark, folder).collect()}
    assert got == want
