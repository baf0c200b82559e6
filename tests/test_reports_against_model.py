"""Reports, audits and keyed reads against the row-by-row model, on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import median
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import model
from utxo_spark import jobs


@pytest.fixture(scope="module")
def case(data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(os.path.join(folder, "block_docs.parquet")).to_pylist()
    accepted = model.accepted(rows)
    canon = model.canonical(accepted)
    blocks = {height: accepted[did]["block"] for height, (_, did, _) in canon.items()}
    keys = pq.read_table(os.path.join(folder, "lookup_keys.parquet")).to_pylist()
    return SimpleNamespace(
        folder=folder, rows=rows, accepted=accepted, canon=canon, blocks=blocks, keys=keys, built=model.build(list(blocks.values()))
    )


def _time(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def _rows(table, *names):
    """How often each row occurs, as the named columns; amounts as whole numbers."""
    plain = lambda v: int(v) if type(v).__name__ == "Decimal" else tuple(v) if isinstance(v, list) else v
    return Counter(tuple(plain(row[name]) for name in names) for row in table.collect())


def _fees(case):
    """(height, index) -> (fee, size) of the transactions whose inputs are all resolved."""
    resolved = {(i["block_height"], i["txid"], i["vin"]) for i, o in case.built["spends"] if i and o}
    unpriced = {
        (i["block_height"], i["txid"])
        for i in case.built["inputs"]
        if i["coinbase"] is not None or (i["block_height"], i["txid"], i["vin"]) not in resolved
    }
    out = {}
    for t in case.built["txs"]:
        key = t["block_height"], t["txid"]
        if key not in unpriced and t["inputs_count"]:
            size = len(case.blocks[t["block_height"]]["tx"][t["index"]]["hex"]) // 2
            out[t["block_height"], t["index"]] = case.built["inputs_total"][key] - t["outputs_total"], size
    return out


def test_top_receivers(spark, case):
    ranked = sorted(case.built["stats"].items(), key=lambda item: (-item[1][2], item[0]))[:100]
    got = _rows(jobs.top_receivers(spark, case.folder), "rank", "address", "received", "count_unspent", "count_history")
    assert got == Counter((i, a, s[2], s[1], s[0]) for i, (a, s) in enumerate(ranked, 1))


def test_address_first_last_seen(spark, case):
    own = defaultdict(list)
    for (address, height, _), h in case.built["history"].items():
        own[address].append((height, _time(h["time"]), h["received"] > 0, h["sent"] > 0))
    want = Counter()
    for address, rows in own.items():
        heights, times, received, sent = zip(*rows, strict=True)
        want[address, min(heights), max(heights), min(times), max(times), len(rows), sum(received), sum(sent)] += 1
    names = "address", "first_height", "last_height", "first_time", "last_time", "transactions", "receiving", "spending"
    assert _rows(jobs.address_first_last_seen(spark, case.folder), *names) == want


def test_output_spend_delay(spark, case):
    pairs, value = Counter(), Counter()
    for i, o in case.built["spends"]:
        if i and o:
            pairs[i["block_height"] - o["block_height"]] += 1
            value[i["block_height"] - o["block_height"]] += o["value"]
    assert pairs
    got = _rows(jobs.output_spend_delay(spark, case.folder), "delay", "pairs", "value")
    assert got == Counter((delay, n, value[delay]) for delay, n in pairs.items())


def test_balance_consistency_check(spark, case):
    held = Counter()
    for address, *_, value in case.built["unspent"]:
        held[address] += value
    want = Counter((a, s[2] - s[3], held[a], s[2] - s[3] - held[a]) for a, s in case.built["stats"].items() if s[2] - s[3] != held[a])
    names = "address", "ledger_balance", "unspent_balance", "difference"
    assert _rows(jobs.balance_consistency_check(spark, case.folder), *names) == want


def test_overspending_transactions(spark, case):
    at = {(t["block_height"], t["index"]): t for t in case.built["txs"]}
    want = Counter((*key, at[key]["txid"], at[key]["outputs_total"], -fee) for key, (fee, _) in _fees(case).items() if fee < 0)
    got = _rows(jobs.overspending_transactions(spark, case.folder), "block_height", "index", "txid", "outputs_total", "excess")
    assert got == want


def test_block_fee_summary(spark, case):
    fees = _fees(case)
    coinbase = {(i["block_height"], i["txid"]) for i in case.built["inputs"] if i["coinbase"] is not None}
    got = {r.height: r for r in jobs.block_fee_summary(spark, case.folder).collect()}
    assert set(got) == set(case.blocks)
    for height, row in got.items():
        txs = [t for t in case.built["txs"] if t["block_height"] == height]
        priced = [fees[height, t["index"]] for t in txs if (height, t["index"]) in fees]
        minted = [t for t in txs if (height, t["txid"]) in coinbase]
        want = len(txs), sum(fee for fee, _ in priced), len(priced), len(txs) - len(priced) - len(minted)
        assert (row.transactions_count, int(row.fees), row.priced, row.unpriced) == want
        assert int(row.coinbase_out) == sum(t["outputs_total"] for t in minted)
        rates = [fee / size for fee, size in priced if size]
        assert row.median_fee_rate == (pytest.approx(median(rates)) if rates else None)


def test_daily_chain_activity(spark, case):
    days = defaultdict(lambda: [0, 0, 0, 0, set()])
    day_of = {height: _time(block["time"]).date() for height, block in case.blocks.items()}
    for day in day_of.values():
        days[day][0] += 1
    for t in case.built["txs"]:
        day = days[day_of[t["block_height"]]]
        day[1] += 1
        day[2] += t["outputs_count"]
        day[3] += t["outputs_total"]
    for o in case.built["outputs"]:
        days[day_of[o["block_height"]]][4].update(o["addresses"] or [])
    names = "day", "blocks", "transactions", "outputs", "outputs_total", "receiving_addresses"
    got = _rows(jobs.daily_chain_activity(spark, case.folder), *names)
    assert got == Counter((day, *counts, len(addresses)) for day, (*counts, addresses) in days.items())


def test_fork_blocks(spark, case):
    arrived = defaultdict(lambda: defaultdict(list))
    for did, a in case.accepted.items():
        arrived[a["block"]["height"]][model.lower(a["block"]["hash"])].append((a["landed_at"], did))
    want = Counter()
    for height, hashes in arrived.items():
        for block, landed in hashes.items() if len(hashes) > 1 else ():
            want[height, block, len(landed), min(landed)[0].timestamp(), case.canon[height][0] == block] += 1
    assert want
    got = jobs.fork_blocks(spark, case.folder).collect()
    assert Counter((r.height, r.hash, r.deliveries, r.first_landed_at.timestamp(), r.canonical) for r in got) == want


def test_unresolved_inputs(spark, case):
    txids = {t["txid"] for t in case.built["txs"]}
    want = Counter(
        (i["block_height"], i["txid"], i["vin"], i["output_txid"], i["output_vout"], i["output_txid"] in txids)
        for i, o in case.built["spends"]
        if i and not o and i["coinbase"] is None
    )
    names = "block_height", "txid", "vin", "output_txid", "output_vout", "parent_known"
    assert _rows(jobs.unresolved_inputs(spark, case.folder), *names) == want


def test_delivery_quality_by_peer(spark, case):
    faulty = model.quarantine(case.rows)
    chosen, hashes = {did for _, did, _ in case.canon.values()}, {block for block, *_ in case.canon.values()}
    want = Counter()
    for peer in {r["peer"] for r in case.rows}:
        own = [r["delivery_id"] for r in case.rows if r["peer"] == peer]
        ids = set(own)
        good = ids - set(faulty)
        known = {did for did in good if model.lower(case.accepted[did]["block"]["hash"]) in hashes}
        want[peer, len(own), len(ids), len(ids) - len(good), len(good), len(good & chosen), len(known - chosen), len(good - known)] += 1
    names = "peer", "rows", "deliveries", "quarantined", "accepted", "canonical", "repeated", "stale"
    assert _rows(jobs.delivery_quality_by_peer(spark, case.folder), *names) == want


def test_snapshot_and_balances_at_the_middle_height(spark, case):
    heights = sorted(case.canon)
    middle = heights[(len(heights) + 1) // 2 - 1]
    unspent = model.build([block for height, block in case.blocks.items() if height <= middle])["unspent"]
    got = _rows(jobs.utxo_snapshot_at_height(spark, case.folder), "address", "block_height", "txid", "vout", "value")
    assert got == Counter(unspent)
    balance, outputs = Counter(), Counter()
    for address, *_, value in unspent:
        balance[address] += value
        outputs[address] += 1
    got = _rows(jobs.balances_at_height(spark, case.folder), "address", "balance", "outputs")
    assert got == Counter((a, balance[a], n) for a, n in outputs.items())


def test_heights_and_links(spark, case):
    top = max(case.canon)
    assert _rows(jobs.best_block(spark, case.folder), "height", "hash") == Counter([(top, case.canon[top][0])])
    tip = max(a["block"]["height"] for a in case.accepted.values())
    got = _rows(jobs.stable_blocks(spark, case.folder), "height", "hash", "delivery_id")
    assert got == Counter((h, block, did) for h, (block, did, _) in case.canon.items() if h <= tip - 3)
    missing = sum(height + 1 not in case.canon for height in case.canon)
    got = _rows(jobs.chain_link_check(spark, case.folder), "null_links", "broken_links", "ok")
    assert got == Counter([(missing, missing - 1, missing == 1)])


def test_pending_blocks(spark, case):
    landed = [r["landed_at"] for r in case.rows if r["landed_at"] is not None]
    cut = min(landed) + (max(landed) - min(landed)) / 2
    early = model.canonical(model.accepted([r for r in case.rows if r["landed_at"] is not None and r["landed_at"] <= cut]))
    indexed = {block for block, *_ in early.values()}
    want = Counter((height, block) for height, (block, *_) in case.canon.items() if block not in indexed)
    assert want
    assert _rows(jobs.pending_blocks(spark, case.folder), "height", "hash") == want


def _asked(case, kind):
    """(key_id, key, vout) of the requests of one kind; hashes in lower case, malformed keys left out."""
    shape = {"height": r"[0-9]+", "address": r"(?s).*"}.get(kind, r"[0-9a-f]{64}")
    for k in case.keys:
        key = (k["key"] or "").strip()
        key = key if kind in ("height", "address") else key.lower()
        if k["kind"] == kind and k["key"] is not None and re.fullmatch(shape, key):
            yield k["key_id"], int(key) if kind == "height" else key, k["vout"]


def test_block_reads(spark, case):
    totals, counts = defaultdict(int), Counter(t["block_height"] for t in case.built["txs"])
    for (height, _), value in case.built["inputs_total"].items():
        totals[height] += value
    height_of = {block: height for height, (block, *_) in case.canon.items()}
    asked = [(key_id, height_of.get(key)) for key_id, key, _ in _asked(case, "block_hash")]
    asked += [(key_id, key) for key_id, key, _ in _asked(case, "height")]
    want = Counter((i, h, case.canon[h][0], case.canon.get(h + 1, [None])[0], counts[h], totals[h]) for i, h in asked if h in case.canon)
    assert want
    names = "key_id", "height", "hash", "next_hash", "transactions_count", "inputs_total"
    assert _rows(jobs.lookup_block(spark, case.folder), *names) == want
    want = Counter(
        (i, h, t["index"], t["txid"], t["inputs_count"], t["outputs_count"], t["outputs_total"])
        for i, h, _ in _asked(case, "height")
        for t in case.built["txs"]
        if t["block_height"] == h
    )
    names = "key_id", "block_height", "index", "txid", "inputs_count", "outputs_count", "outputs_total"
    assert _rows(jobs.block_transactions(spark, case.folder), *names) == want


def test_transaction_reads(spark, case):
    history = Counter((height, txid) for _, height, txid in case.built["history"])
    found = [(i, t) for i, txid, _ in _asked(case, "txid") for t in case.built["txs"] if t["txid"] == txid]
    assert found
    got = _rows(jobs.lookup_transaction(spark, case.folder), "key_id", "block_height", "index", "txid", "outputs_total", "history_rows")
    assert got == Counter(
        (i, t["block_height"], t["index"], t["txid"], t["outputs_total"], history[t["block_height"], t["txid"]]) for i, t in found
    )
    got = {(r.key_id, r.block_height): r for r in jobs.transaction_detail(spark, case.folder).collect()}
    assert set(got) == {(i, t["block_height"]) for i, t in found}
    for i, t in found:
        key = t["block_height"], t["txid"]
        row = got[i, t["block_height"]]
        spent = [(a["vin"], o["txid"], o["vout"], o["value"]) for a, o in case.built["spends"] if a and o and (a["block_height"], a["txid"]) == key]
        assert [(x.vin, x.output_txid, x.output_vout, int(x.value)) for x in row.inputs] == sorted(spent)
        made = [(o["vout"], o["value"], a and a["txid"], a and a["vin"]) for a, o in case.built["spends"] if o and (o["block_height"], o["txid"]) == key]
        outputs = [(x.vout, int(x.value), x.spent_by_txid, x.spent_by_vin) for x in row.outputs]
        assert Counter(outputs) == Counter(made)
        assert [x[0] for x in outputs] == sorted(x[0] for x in outputs)


def test_output_and_address_reads(spark, case):
    want = Counter(
        (i, o["block_height"], txid, vout, o["value"], a and a["block_height"], a and a["txid"], a and a["vin"])
        for i, txid, vout in _asked(case, "outpoint")
        for a, o in case.built["spends"]
        if o and (o["txid"], o["vout"]) == (txid, vout)
    )
    assert want
    names = "key_id", "output_block_height", "output_txid", "output_vout", "value", "input_block_height", "input_txid", "input_vin"
    assert _rows(jobs.lookup_outpoint(spark, case.folder), *names) == want
    asked = [(i, address) for i, address, _ in _asked(case, "address")]
    stats = case.built["stats"]
    names = "key_id", "address", "count_history_confirmed", "count_unspent_confirmed", "received_confirmed", "sent_confirmed"
    got = _rows(jobs.lookup_address_stats(spark, case.folder), *names)
    assert got == Counter((i, a, *stats[a]) for i, a in asked if a in stats)
    want = Counter((i, *row) for i, a in asked for row in case.built["unspent"] if row[0] == a)
    assert want
    assert _rows(jobs.address_utxos(spark, case.folder), "key_id", "address", "block_height", "txid", "vout", "value") == want
