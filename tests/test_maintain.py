"""Rollback and append on a built index equal a batch build of the same blocks."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from utxo_spark import jobs
from utxo_spark.plans import maintain as mt
from utxo_spark.sources import store as st

FOLDERS = ["sf0.001", "odd"]


def _norm(df):
    rows = []
    for r in df.collect():
        d = r.asDict()
        rows.append(tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(d.items())))
    return Counter(rows)


def _same_tables(got: dict, want: dict):
    spark = want["blocks"].sparkSession
    want = st.staged(spark, want, "want")
    for name in mt.TABLES:
        cols = sorted(want[name].columns)
        assert _norm(got[name].select(*cols)) == _norm(want[name].select(*cols)), name


@pytest.fixture(scope="module", params=FOLDERS)
def led(request, spark, data_dir):
    return jobs.ledger(spark, os.path.join(data_dir, request.param))


def test_rollback_equals_build_of_prefix(led):
    heights = sorted(r.height for r in led.canonical.select("height").collect())
    cut = heights[len(heights) // 2]
    got = mt.rollback_tables(st.staged(led.blocks_content.sparkSession, led.tables(), "t"), cut)
    want = led.restrict(F.col("height") < cut).tables()
    _same_tables(got, want)


def test_rollback_of_the_top_sends_no_history_about(spark, data_dir):
    led = jobs.ledger(spark, os.path.join(data_dir, "sf0.01"))
    top = led.canonical.agg(F.max("height")).first()[0]
    tables = st.staged(spark, led.tables(), "t")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small enough for the tables to count as large beside what one removed block reaches.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        got = mt.rollback_tables(tables, top)
        for name, kind in {"history": "LeftAnti", "transactions": "LeftOuter"}.items():
            plan = got[name]._jdf.queryExecution().executedPlan().toString()
            assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and kind in line], name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_append_equals_build_of_union(led):
    heights = sorted(r.height for r in led.canonical.select("height").collect())
    cut = heights[len(heights) // 2]
    old = led.restrict(F.col("height") < cut)
    new_blocks = led.blocks_content.where(F.col("height") >= cut)
    spark = led.blocks_content.sparkSession
    existing = st.staged(spark, old.tables(), "t")
    new_blocks = st.staged(spark, {"b": new_blocks}, "b")["b"]
    got = mt.append_tables(existing, new_blocks)
    _same_tables(got, led.tables())


def test_backfill_equals_build_of_all_rows(spark, data_dir):
    from utxo_spark.plans import build as bl

    for folder in FOLDERS:
        root = os.path.join(data_dir, folder)
        docs = jobs.landed_docs(spark, root)
        cut = jobs._midpoint(docs)
        old = jobs.Ledger.from_docs(docs.where(F.col("landed_at") <= F.lit(cut)))
        new = jobs.Ledger.from_docs(docs)
        existing = bl.write_ledger(spark, old.blocks_content, st.shared_folder(spark, "old"), laid_out=False)
        content = bl.stage(new.blocks_content, st.shared_folder(spark, "new"))
        got, _ = mt.reconcile_tables(existing, old.canonical, content)
        _same_tables(got, new.tables())
        report = {r.height: r.resolved_inputs for r in mt.backfill_report(old.canonical, existing["inputs"], got).collect()}
        old_heights = {r.height for r in old.canonical.collect()}
        best = max(old_heights)
        new_heights = {r.height for r in new.canonical.collect()}
        assert set(report) == {h for h in new_heights - old_heights if h <= best}


def test_reorg_replay_ends_at_batch_build(spark, data_dir):
    from utxo_spark.operators import canonical as can
    from utxo_spark.plans import build as bl

    for folder in FOLDERS:
        led = jobs.ledger(spark, os.path.join(data_dir, folder))
        first = mt.first_arrivals(led.accepted)
        existing = bl.write_ledger(spark, can.canonical_content(led.docs, first), st.shared_folder(spark, "f"), laid_out=False)
        content = bl.stage(led.blocks_content, st.shared_folder(spark, "c"))
        got, changed = mt.reconcile_tables(existing, first.select("height", "hash"), content)
        _same_tables(got, led.tables())
        report = mt.reorg_report(led.accepted, led.canonical).collect()
        if report:
            assert changed == min(r.height for r in report)
        reported = {r.height: r.new_hash for r in jobs.reorg_replace(spark, os.path.join(data_dir, folder)).collect()}
        assert reported == {r.height: r.new_hash for r in report}
