"""The streaming ingestion, fed in several files and restarted, equals the batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from utxo_spark import jobs
from utxo_spark.streaming import ingest as ig


def _land(rows, folder: str, first: int, last: int, parts: int):
    """Write rows[first:last] as several landed files, in landing order."""
    chunk = max(1, (last - first + parts - 1) // parts)
    for n, i in enumerate(range(first, last, chunk)):
        part = rows[i : min(i + chunk, last)]
        pq.write_table(pa.Table.from_pylist(part), os.path.join(folder, f"block_docs-{first:05d}-{n:03d}.parquet"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def streamed(request, spark, data_dir, tmp_path_factory):
    source = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(source, "block_docs.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: (r["landed_at"], r["delivery_id"]))
    # Copy rows arrive again later, in another file, as repeated deliveries do.
    rows = rows + rows[: max(1, len(rows) // 10)]
    landing = str(tmp_path_factory.mktemp("landing"))
    state_path = str(tmp_path_factory.mktemp("state"))
    opts = ig.StreamOptions(sketches=True, promote=True)
    half = len(rows) // 2
    _land(rows, landing, 0, half, 3)
    ig.run_ingest(spark, ig.doc_stream(spark, landing, max_files=1), state_path, opts)
    # A restart with the same checkpoint picks up only the files that arrived since.
    _land(rows, landing, half, len(rows), 3)
    state = ig.run_ingest(spark, ig.doc_stream(spark, landing, max_files=1), state_path, opts)
    return source, state


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_once_per_delivery(spark, streamed):
    source, state = streamed
    got = state.quarantine()
    assert got.count() == got.select("delivery_id").distinct().count()
    assert _set(got) == _set(jobs.quarantine_block_docs(spark, source))


def test_missing_heights(spark, streamed):
    source, state = streamed
    assert _set(ig.missing_heights(state)) == _set(jobs.missing_heights(spark, source))


def test_promoted_index_equals_batch_build_of_stable_run(spark, streamed):
    source, state = streamed
    led = jobs.ledger(spark, source)
    tip = led.accepted.agg(F.max("height")).first()[0]
    top = ig.promotion_top(led.canonical, tip, 0, 3)
    want = led.restrict(F.col("height") <= top)
    tables = state.index()
    assert tables is not None
    cols = want.blocks.columns
    assert _set(tables["blocks"].select(*cols)) == _set(want.blocks)
    cols = want.stats.columns
    assert _set(tables["stats"].select(*cols)) == _set(want.stats)


def test_daily_receiving_addresses_within_five_percent(spark, streamed):
    source, state = streamed
    exact = {r.day: r.receiving_addresses for r in jobs.daily_chain_activity(spark, source).collect()}
    got = {r.day: r.receiving_addresses for r in ig.daily_receiving_addresses(state).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _bag(df):
    from collections import Counter

    def frozen(v):
        if isinstance(v, list):
            return tuple(frozen(x) for x in v)
        if isinstance(v, bytearray):
            return bytes(v)
        return v

    return Counter(tuple(frozen(v) for v in r) for r in df.collect())


def test_replayed_batch_changes_nothing(spark, data_dir, tmp_path):
    """A batch run again under the same id, as after a restart, leaves every table as it was."""
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "block_docs.parquet"))
    state = ig.StreamState(spark, str(tmp_path / "state"))
    opts = ig.StreamOptions(sketches=True, promote=True)
    ig._land_batch(state, opts, docs, 0)
    before = {name: _bag(df) for name, df in state.index().items()}
    quarantined = _bag(state.quarantine())
    ig._land_batch(state, opts, docs, 0)
    assert _bag(state.quarantine()) == quarantined
    assert {name: _bag(df) for name, df in state.index().items()} == before
    # The same rows in a later batch are copies of deliveries already seen.
    ig._land_batch(state, opts, docs, 1)
    assert _bag(state.quarantine()) == quarantined
    assert state.read("headers", ig.HEADER_SCHEMA).where("batch = 1").count() == 0
