"""Running balances, payments between addresses and index changes against plain Python versions."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from utxo_spark import jobs
from utxo_spark.operators import diff, flows
from utxo_spark.operators import ledger as lg

LAST = float("inf")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(spark, data_dir, request):
    found = jobs.ledger(spark, os.path.join(data_dir, request.param)).history
    # The newest rows stand in for unconfirmed ones.
    top = found.agg(F.max("block_height")).first()[0]
    height = F.when(F.col("block_height") < top, F.col("block_height"))
    index = F.when(F.col("block_height") < top, F.col("tx_index"))
    return found.withColumns({"block_height": height, "tx_index": index}).cache()


def test_balance_after_every_row(history):
    expected, balance = {}, defaultdict(int)
    rows = history.collect()
    for r in sorted(rows, key=lambda r: (LAST if r.block_height is None else r.block_height,
                                         LAST if r.tx_index is None else r.tx_index, r.time, r.txid)):
        balance[r.address] += int(r.received - r.sent)
        expected[r.address, r.block_height, r.txid] = balance[r.address]
    for width in (1, 64):
        got = flows.address_balance_history(history, width).collect()
        assert len(got) == len(rows)
        assert {(r.address, r.block_height, r.txid): int(r.balance) for r in got} == expected


def test_every_payer_pays_every_other_payee(history):
    parties = defaultdict(list)
    for r in history.where("block_height is not null").collect():
        parties[r.block_height, r.txid].append(r)
    expected = defaultdict(lambda: [0, 0, []])
    for rows in parties.values():
        for a in rows:
            for b in rows:
                if a.sent > 0 and b.received > 0 and a.address != b.address:
                    pair = expected[a.address, b.address]
                    pair[0] += 1
                    pair[1] += int(b.received)
                    pair[2].append(b.time)
    got = {(r.payer, r.payee): (r.transactions, int(r.value), r.first_time, r.last_time)
           for r in flows.payment_graph(history).collect()}
    assert got == {k: (n, value, min(times), max(times)) for k, (n, value, times) in expected.items()}


def test_changes_of_a_table(spark):
    schema = "address string, block_height int, txid string, vout int, value long"
    old = spark.createDataFrame([("a", 1, "t", 0, 5), ("a", 1, "t", 0, 5), ("b", 1, "t", 0, 5), ("c", None, "t", 0, None)], schema)
    new = spark.createDataFrame([("a", 1, "t", 0, 5), ("b", 1, "t", 0, 6), ("b", 1, "t", 0, 7), ("c", None, "t", 0, None)], schema)
    there = {(r.key, r.change, r.rows) for r in diff.table_diff(old, new, "unspent").collect()}
    assert there == {("a:t:0", "removed", 1), ("b:t:0", "changed", 1), ("b:t:0", "added", 1)}
    back = {(r.key, r.change, r.rows) for r in diff.table_diff(new, old, "unspent").collect()}
    assert back == {("a:t:0", "added", 1), ("b:t:0", "changed", 1), ("b:t:0", "removed", 1)}


def test_keys_are_made_only_for_rows_that_differ(spark):
    old = spark.createDataFrame([("a", 1), ("b", 1)], "address string, count_history_confirmed int")
    new = spark.createDataFrame([("a", 1), ("b", 2)], "address string, count_history_confirmed int")
    changes = diff.table_diff(old, new, "stats")
    # The digests of rows that differ are sent to the tables, so that no other row's key is shuffled.
    assert "BroadcastHashJoin" in changes._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in changes.collect()] == [("stats", "b", "changed", 1)]


def test_versions_differ_by_the_blocks_that_landed_since(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.index_diff(spark, folder, datetime(1970, 1, 2))
    rows = {r.table_name: r.n for r in got.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert {r.change for r in got.select("change").distinct().collect()} == {"added"}
    assert rows["blocks"] == jobs.canonical_blocks(spark, folder).count()
    assert set(rows) == {*diff.KEYS, "spends"}


def test_a_transaction_listed_twice_counts_twice_in_its_block(spark):
    headers = spark.createDataFrame(
        [(7, "h", None, None, 1, None, 2, 2, 2, 20)],
        "height int, hash string, prev_hash string, next_hash string, size int, time timestamp_ntz, "
        "transactions_count int, inputs_count int, outputs_count int, outputs_total long",
    )
    txs = spark.createDataFrame(
        [(7, i, "t", None, None, 1, 1, 10) for i in range(2)],
        "block_height int, index int, txid string, raw binary, time timestamp_ntz, inputs_count int, outputs_count int, outputs_total long",
    )
    resolved = spark.createDataFrame([(7, "t", Decimal(10))], "block_height int, txid string, value decimal(30,0)")
    totals = lg.transaction_totals(txs, resolved)
    assert lg.block_totals(headers, totals).first().inputs_total == 20
