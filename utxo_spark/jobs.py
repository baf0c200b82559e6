"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``block_docs.parquet``, ``node_replies.parquet``, ...) and returns
the result as a DataFrame.

The functions here only wire sources to operators; the work itself lives in
``utxo_spark.operators``, ``utxo_spark.plans`` and ``utxo_spark.streaming``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.operators import analytics as an
from utxo_spark.operators import audit as au
from utxo_spark.operators import canonical as can
from utxo_spark.operators import chain as ch
from utxo_spark.operators import clusters as cl
from utxo_spark.operators import diff as df
from utxo_spark.operators import flows as fw
from utxo_spark.operators import ledger as lg
from utxo_spark.operators import reads as rd
from utxo_spark.operators import trace as tr
from utxo_spark.operators import walk as wk
from utxo_spark.plans import build as bl
from utxo_spark.plans import maintain as mt
from utxo_spark.plans import mempool as mp
from utxo_spark.plans import stored as sd
from utxo_spark.plans import sync as sy
from utxo_spark.plans.index import Ledger
from utxo_spark.operators.order import kth_smallest
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import node_replies as nr
from utxo_spark.sources import store as st
from utxo_spark.streaming import deposits as dp
from utxo_spark.streaming import ingest as ig


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landed_docs(spark: SparkSession, root: str) -> DataFrame:
    return bd.load_block_docs(spark, table_path(root, "block_docs"))


def ledger(spark: SparkSession, root: str) -> Ledger:
    """The index over every canonical block of the landed documents."""
    return Ledger.from_docs(landed_docs(spark, root))


# Decode, quarantine and choice ----------------------------------------------


def quarantine_block_docs(spark: SparkSession, root: str) -> DataFrame:
    faulty = bd.quarantine_block_docs(landed_docs(spark, root))
    return st.staged(spark, {"quarantine": faulty}, "quarantine")["quarantine"]


def read_block_docs(spark: SparkSession, root: str) -> DataFrame:
    return bd.read_block_docs(landed_docs(spark, root))


def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).canonical


def fork_blocks(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return can.fork_blocks(led.accepted, led.canonical)


# Flattened tables --------------------------------------------------------------


def block_headers(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).headers


def flatten_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).txs


def flatten_inputs(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).inputs


def flatten_outputs(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).outputs


def explode_addresses(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).addresses


# Spend link, totals and ledger -----------------------------------------------


def link_spends(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).spends, "spends")


def resolve_inputs(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root).resolved


def transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).transactions, "transactions")


def block_totals(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).blocks, "blocks")


def link_next_hash(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return lg.link_next_hash(led.canonical.select("height", "hash"))


def address_history(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).history, "history")


def address_unspent(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).unspent, "unspent")


def history_totals(spark: SparkSession, root: str) -> DataFrame:
    return lg.history_totals(ledger(spark, root).history)


def unspent_counts(spark: SparkSession, root: str) -> DataFrame:
    return lg.unspent_counts(ledger(spark, root).unspent)


def address_stats(spark: SparkSession, root: str) -> DataFrame:
    return st.written(ledger(spark, root).stats, "stats")


# Questions over the index -----------------------------------------------------


def top_receivers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return an.top_receivers(ledger(spark, root).stats, k)


def address_balances(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.address_balances(led.stats, led.unspent)


def richest_addresses(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    led = ledger(spark, root)
    return an.richest_addresses(an.address_balances(led.stats, led.unspent), k)


def _priced_inputs(led: Ledger) -> DataFrame:
    return led.transactions_narrow.withColumn("size", (F.col("hex_length") / 2).cast("int"))


def transaction_fees(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.transaction_fees(_priced_inputs(led), led.inputs, led.resolved)


def overspending_transactions(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.overspending_transactions(_priced_inputs(led), led.inputs, led.resolved)


def block_fee_summary(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    fees = an.transaction_fees(_priced_inputs(led), led.inputs, led.resolved)
    return an.block_fee_summary(led.blocks, led.transactions_narrow, fees)


def daily_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.daily_chain_activity(led.blocks, led.addresses)


def address_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return an.address_first_last_seen(ledger(spark, root).history)


def output_spend_delay(spark: SparkSession, root: str) -> DataFrame:
    return an.output_spend_delay(ledger(spark, root).spends)


def coinbase_payees(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.coinbase_payees(led.credits, led.canonical)


def balance_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.balance_consistency_check(led.stats, led.unspent)


# Audits --------------------------------------------------------------------------


def _audit_tables(led: Ledger) -> dict[str, DataFrame]:
    return {
        "blocks": led.blocks,
        "transactions": led.transactions,
        "inputs": led.inputs,
        "outputs": led.outputs,
        "spends": led.spends,
        "history": led.history,
        "unspent": led.unspent,
        "stats": led.stats,
    }


def chain_link_check(spark: SparkSession, root: str) -> DataFrame:
    return au.chain_link_check(ledger(spark, root).blocks)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return au.duplicate_keys(_audit_tables(ledger(spark, root)))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return au.null_violations(_audit_tables(ledger(spark, root)))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return au.orphan_rows(_audit_tables(ledger(spark, root)))


def double_spends(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return au.double_spends(led.inputs, led.outputs)


def unresolved_inputs(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return au.unresolved_inputs(led.inputs, led.outputs, led.tx_facts)


def delivery_quality_by_peer(spark: SparkSession, root: str) -> DataFrame:
    docs = landed_docs(spark, root)
    led = Ledger.from_docs(docs)
    return au.delivery_quality_by_peer(docs, bd.delivery_verdicts(docs), led.canonical)


# Heights, tips and sync planning -------------------------------------------------


def tip_readings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "tip_readings"))


def node_replies(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "node_replies"))


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "lookup_keys"))


def best_block(spark: SparkSession, root: str) -> DataFrame:
    return ch.best_block(ledger(spark, root).canonical)


def missing_heights(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    return ch.missing_heights(spark, ledger(spark, root).canonical, start)


def stable_blocks(spark: SparkSession, root: str, start: int = 0, tip: int | None = None) -> DataFrame:
    led = ledger(spark, root)
    if tip is None:
        tip = led.accepted.agg(F.max("height")).first()[0]
    return ch.stable_blocks(led.canonical, tip, start)


def _midpoint(docs: DataFrame):
    bounds = docs.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if bounds["lo"] is None:
        return None
    return bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2


def pending_blocks(spark: SparkSession, root: str) -> DataFrame:
    docs = landed_docs(spark, root)
    cut = _midpoint(docs)
    everything = Ledger.from_docs(docs).canonical
    indexed = Ledger.from_docs(docs.where(F.col("landed_at") <= F.lit(cut))).canonical
    return ch.pending_blocks(everything, indexed)


def sync_plan(
    spark: SparkSession, root: str, start: int = 0, depth: int = 3, initial: bool = True, tip: int | None = None
) -> DataFrame:
    if tip is None:
        tip = tip_readings(spark, root).agg(F.max("tip_height")).first()[0]
    return ch.sync_plan(spark, ledger(spark, root).canonical, tip, start, depth, initial)


def current_tip(spark: SparkSession, root: str) -> DataFrame:
    return ch.current_tip(tip_readings(spark, root))


def index_identity_check(spark: SparkSession, root: str) -> DataFrame:
    return ch.index_identity_check(spark.read.parquet(table_path(root, "index_targets")))


def triage_node_replies(spark: SparkSession, root: str) -> DataFrame:
    return nr.triage_node_replies(node_replies(spark, root))


def fetch_outcome_by_height(spark: SparkSession, root: str) -> DataFrame:
    return nr.fetch_outcome_by_height(nr.triage_node_replies(node_replies(spark, root)))


# Keyed reads ------------------------------------------------------------------------


def lookup_block(spark: SparkSession, root: str) -> DataFrame:
    return rd.lookup_block(ledger(spark, root).blocks, lookup_keys(spark, root))


def lookup_transaction(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return rd.lookup_transaction(led.transactions, led.history, lookup_keys(spark, root))


def lookup_outpoint(spark: SparkSession, root: str) -> DataFrame:
    return rd.lookup_outpoint(ledger(spark, root).spends, lookup_keys(spark, root))


def lookup_address_stats(spark: SparkSession, root: str) -> DataFrame:
    return rd.lookup_address_stats(ledger(spark, root).stats, lookup_keys(spark, root))


def address_utxos(spark: SparkSession, root: str) -> DataFrame:
    return rd.address_utxos(ledger(spark, root).unspent, lookup_keys(spark, root))


def block_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rd.block_transactions(ledger(spark, root).transactions, lookup_keys(spark, root))


def transaction_detail(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return rd.transaction_detail(led.transactions, led.resolved, led.spends, lookup_keys(spark, root))


def address_history_page(spark: SparkSession, root: str) -> DataFrame:
    cursors = spark.read.parquet(table_path(root, "history_cursors"))
    # The ledger feeds the ranking, the slice counts and the page join; it is
    # materialised once rather than derived three times.
    history = st.cut_lineage(ledger(spark, root).history)
    return rd.address_history_page(history, cursors)


def serve_stored_index(spark: SparkSession, root: str, cut: datetime | None = None) -> DataFrame:
    """Answer all keyed requests from a stored index that was built earlier and is brought up to date first.

    The earlier run is that over the documents landed up to ``cut``, by default
    the middle of the landing window.
    """
    docs = landed_docs(spark, root)
    path = st.shared_folder(spark, "stored")
    cut = cut or _midpoint(docs)
    sd.StoredIndex.create(spark, path).add(docs.where(F.col("landed_at") <= F.lit(cut)))
    index = sd.StoredIndex.open(spark, path)
    index.add(docs)
    return index.answer(lookup_keys(spark, root))


# Point-in-time views, approximations and maintenance -----------------------------------


def lower_median_height(blocks: DataFrame) -> int | None:
    """The ceil(n/2)-th smallest stored height."""
    n = blocks.count()
    if n == 0:
        return None
    return kth_smallest(blocks, "height", (n + 1) // 2)


def utxo_snapshot_at_height(spark: SparkSession, root: str, height: int | None = None) -> DataFrame:
    led = ledger(spark, root)
    if height is None:
        height = lower_median_height(led.canonical)
    return led.restrict(F.col("height") <= F.lit(height)).unspent


def balances_at_height(spark: SparkSession, root: str, height: int | None = None) -> DataFrame:
    return an.utxo_balances(utxo_snapshot_at_height(spark, root, height))


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_distinct_addresses(ledger(spark, root).addresses)


def approx_output_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_output_value_quantiles(ledger(spark, root).outputs)


def approx_top_receivers(spark: SparkSession, root: str) -> DataFrame:
    return an.heavy_receivers(ledger(spark, root).addresses)


def rollback_blocks(spark: SparkSession, root: str, from_height: int | None = None) -> DataFrame:
    led = ledger(spark, root)
    if from_height is None:
        best = ch.best_height(led.canonical)
        from_height = 0 if best is None else best - 10
    existing = bl.write_ledger(spark, led.blocks_content, st.shared_folder(spark, "rollback"), laid_out=False)
    return st.staged(spark, mt.rollback_tables(existing, from_height), "rolled-back")["stats"]


def append_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Offer the upper half of the canonical blocks to an index of the lower half."""
    led = ledger(spark, root)
    m = lower_median_height(led.canonical)
    if m is None:
        return spark.createDataFrame([], "height bigint, hash string, outcome string")
    folder = st.shared_folder(spark, "append")
    blocks = bl.stage(led.blocks_content, f"{folder}/landed")
    existing = bl.write_ledger(spark, blocks.where(F.col("height") < F.lit(m)), f"{folder}/index", laid_out=False)
    offered = blocks.where(F.col("height") >= F.lit(m))
    outcomes = mt.append_outcomes(existing["blocks"].select("height", "hash"), offered.select("height", "hash", "prev_hash"))
    accepted = F.broadcast(outcomes.where(F.col("outcome") == "appended").select("height"))
    appended = offered.join(accepted, "height", "left_semi")
    updated = st.staged(spark, mt.append_tables(existing, appended), "appended")["blocks"]
    # An appended block is reported as such once it is in the updated index.
    stored = updated.select(F.col("height").cast("bigint").alias("height"), F.col("hash").alias("stored_hash"))
    return outcomes.join(stored, "height", "left").select(
        "height",
        "hash",
        F.when((F.col("outcome") == "appended") & ~F.col("hash").eqNullSafe(F.col("stored_hash")), F.lit("lost"))
        .otherwise(F.col("outcome"))
        .alias("outcome"),
    )


def main_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    return wk.main_chain_walk(can.latest_per_hash(ledger(spark, root).accepted))


def build_index(spark: SparkSession, root: str, target: str = "ledger_main", strict: bool = False) -> DataFrame:
    """Build the index of the landed documents into a fresh folder for ``target``."""
    targets = spark.read.parquet(table_path(root, "index_targets"))
    path = f"{st.shared_folder(spark, 'index')}/{target}"
    return bl.build_index(spark, landed_docs(spark, root), targets, path, target, strict=strict)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Index the rows that landed after the midpoint of the landing window into
    the index of the rows before it, and report the gaps they filled."""
    docs = landed_docs(spark, root)
    cut = _midpoint(docs)
    old = Ledger.from_docs(docs.where(F.col("landed_at") <= F.lit(cut)))
    new = Ledger.from_docs(docs)
    folder = st.shared_folder(spark, "backfill")
    existing = bl.write_ledger(spark, old.blocks_content, f"{folder}/old", laid_out=False)
    content = bl.stage(new.blocks_content, f"{folder}/landed")
    tables, _ = mt.reconcile_tables(existing, old.canonical, content)
    tables = st.staged(spark, tables, "backfilled")
    return mt.backfill_report(old.canonical, existing["inputs"], tables)


def reorg_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replay deliveries: index the first block to arrive at each height, then
    replace those the canonical choice overturned (roll back from the replaced
    height, append the new block and its successors). new_hash is read from
    the index after the replacement."""
    led = ledger(spark, root)
    first = st.cut_lineage(mt.first_arrivals(led.accepted))
    folder = st.shared_folder(spark, "reorg")
    existing = bl.write_ledger(spark, can.canonical_content(led.docs, first), f"{folder}/first", laid_out=False)
    content = bl.stage(led.blocks_content, f"{folder}/landed")
    tables, _ = mt.reconcile_tables(existing, first.select("height", "hash"), content)
    tables = st.staged(spark, tables, "reorganised")
    stored = tables["blocks"].select(F.col("height").cast("bigint").alias("height"), F.col("hash").alias("stored"))
    report = mt.reorg_report(led.accepted, led.canonical)
    return report.join(stored, "height", "left").select(
        "height", "replaced_hash", F.col("stored").alias("new_hash"), "replaced_at"
    )


def fetch_blocks(spark: SparkSession, root: str) -> DataFrame:
    replies = node_replies(spark, root)
    return nr.recorded_fetch(replies, nr.triage_node_replies(replies))


# Streaming ------------------------------------------------------------------------------


def _ingest(spark: SparkSession, root: str, name: str, **options) -> ig.StreamState:
    """Stream the landed documents of a folder through the ingestion job until caught up."""
    # Spark streams a single file only when its path is a pattern.
    source = ig.doc_stream(spark, root, "block_docs.parque[t]")
    return ig.run_ingest(spark, source, st.shared_folder(spark, name), ig.StreamOptions(**options))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "stream-quarantine").quarantine()


def stream_missing_heights(spark: SparkSession, root: str) -> DataFrame:
    return ig.missing_heights(_ingest(spark, root, "stream-gaps"))


def _promoted(spark: SparkSession, root: str, table: str, schema_of: DataFrame) -> DataFrame:
    tables = _ingest(spark, root, "stream-index", promote=True).index()
    if tables is None:
        return spark.createDataFrame([], schema_of.schema)
    return tables[table]


def stream_index(spark: SparkSession, root: str) -> DataFrame:
    return _promoted(spark, root, "blocks", spark.createDataFrame([], BLOCKS_SCHEMA))


def stream_address_stats(spark: SparkSession, root: str) -> DataFrame:
    return _promoted(spark, root, "stats", spark.createDataFrame([], STATS_SCHEMA))


def approx_daily_receiving_addresses(spark: SparkSession, root: str) -> DataFrame:
    return ig.daily_receiving_addresses(_ingest(spark, root, "stream-days", sketches=True))


def stream_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Payments to all requested addresses as blocks land, with the status each has in the end."""
    watched = dp.watched_addresses(lookup_keys(spark, root))
    source = ig.doc_stream(spark, root, "block_docs.parque[t]")
    return dp.deposits(dp.stream_deposits(spark, source, watched, st.shared_folder(spark, "stream-deposits")))


BLOCKS_SCHEMA = (
    "height int, hash string, prev_hash string, next_hash string, size int, time timestamp_ntz, "
    "transactions_count int, inputs_count int, inputs_total decimal(30,0), outputs_count int, "
    "outputs_total decimal(30,0)"
)
STATS_SCHEMA = (
    "address string, count_history_confirmed int, count_history_unconfirmed int, count_unspent_confirmed int, "
    "count_unspent_unconfirmed int, received_confirmed decimal(30,0), received_unconfirmed decimal(30,0), "
    "sent_confirmed decimal(30,0), sent_unconfirmed decimal(30,0)"
)


def sync_from_node(spark: SparkSession, root: str, target: str = "ledger_main") -> DataFrame:
    """Catch up from the recorded node session of a folder and index the stable blocks."""
    path = f"{st.shared_folder(spark, 'sync')}/{target}"
    return sy.sync_from_node(
        spark,
        landed_docs(spark, root),
        node_replies(spark, root),
        tip_readings(spark, root),
        spark.read.parquet(table_path(root, "index_targets")),
        path,
        target,
    )


# Unconfirmed transactions -----------------------------------------------------------------


def _triaged(spark: SparkSession, root: str, led: Ledger) -> DataFrame:
    sightings = spark.read.parquet(table_path(root, "mempool_docs"))
    transactions, _ = mp.read_sightings(sightings)
    return mp.triage_mempool(transactions, led.tx_facts, led.inputs)


def triage_mempool(spark: SparkSession, root: str) -> DataFrame:
    """What became of every unconfirmed transaction seen."""
    return _triaged(spark, root, ledger(spark, root)).select("txid", "first_seen", "sightings", "status")


def index_mempool(spark: SparkSession, root: str) -> DataFrame:
    """The stats of all addresses with the live unconfirmed transactions."""
    folder = st.shared_folder(spark, "confirmed")
    led = Ledger.from_blocks(bl.stage(ledger(spark, root).blocks_content, f"{folder}/landed"))
    live = st.cut_lineage(_triaged(spark, root, led).where("status = 'live'"))
    tables = bl.write_ledger(spark, led.blocks_content, f"{folder}/index", laid_out=False, stored=True)
    laid = mp.index_with_unconfirmed(live, led.inputs_x, led.outputs, tables)
    return st.staged(spark, laid, "with-unconfirmed")["stats"]


# Further questions ------------------------------------------------------------------------


def unspent_age_profile(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    best = ch.best_height(led.canonical)
    if best is None:
        return spark.createDataFrame([], "age_band string, min_age bigint, outputs bigint, value decimal(38,0)")
    return an.unspent_age_profile(led.spends, best)


def peer_landing_delay(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return an.peer_landing_delay(led.accepted, led.canonical, led.headers)


def largest_transactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return an.largest_transactions(_priced_inputs(ledger(spark, root)), k)


def address_balance_history(spark: SparkSession, root: str) -> DataFrame:
    # The ledger feeds the running sums and the slice totals.
    return fw.address_balance_history(st.cut_lineage(ledger(spark, root).history))


def payment_graph(spark: SparkSession, root: str) -> DataFrame:
    # Payers and payees are two sides of the same ledger rows.
    return fw.payment_graph(st.cut_lineage(ledger(spark, root).history))


def index_diff(spark: SparkSession, root: str, cut: datetime | None = None) -> DataFrame:
    """Changes between the index of the documents landed before ``cut`` and that of all documents.

    ``cut`` defaults to the latest replacement of a block by a competing one
    or, without any, to the middle of the landing window.
    """
    docs = landed_docs(spark, root)
    new = Ledger.from_docs(docs)
    if cut is None:
        cut = mt.reorg_report(new.accepted, new.canonical).agg(F.max("replaced_at")).first()[0] or _midpoint(docs)
    old = Ledger.from_docs(docs.where(F.col("landed_at") < F.lit(cut)))
    folder = st.shared_folder(spark, "versions")
    # Most blocks are in both versions: each is decoded and stored once.
    chosen = old.canonical.select("delivery_id").union(new.canonical.select("delivery_id")).distinct()
    content = bl.stage(can.canonical_content(docs, chosen), f"{folder}/landed")

    def version(led: Ledger, name: str) -> dict[str, DataFrame]:
        ids = F.broadcast(led.canonical.select("delivery_id"))
        return bl.write_version(spark, content.join(ids, "delivery_id", "left_semi"), f"{folder}/{name}")

    before, after = version(old, "old"), version(new, "new")
    return df.index_diff(before, after)


def trace_funds(spark: SparkSession, root: str) -> DataFrame:
    """Where the money of the requested outputs went."""
    spends = st.cut_lineage(ledger(spark, root).spends)
    return tr.trace_funds(spends, rd.lookup_outpoint(spends, lookup_keys(spark, root)))


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    return cl.address_clusters(ledger(spark, root).resolved)
