"""Payments to watched addresses, reported as blocks land.

Every payment is reported when its block lands and again each time its status
changes: 'pending' until the block lies three below the highest one seen, then
'settled', and 'reversed' while another block holds the height.

Status belongs to blocks, not to payments. Each batch compares the status of all
blocks with the one last written and reports the payments of those that changed.
Like all tables of the ingestion, a batch's changes go to its own folder and are
worked out from earlier batches only, so a batch that runs again after a restart
reports the same and nothing twice.

A block's content follows from its hash, so its payments are read from the first
deliveries of it to land, and later ones add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.config import STABLE_DEPTH
from utxo_spark.functions.columns import to_satoshi, trim_space
from utxo_spark.operators import canonical as can
from utxo_spark.sources import block_docs as bd
from utxo_spark.streaming import ingest as ig

PAYMENTS = (
    "address string, height bigint, block_hash string, tx_index int, txid string, vout int, value decimal(38,0)"
)
STATUS = "block_hash string, status string"


def watched_addresses(keys: DataFrame) -> DataFrame:
    """The distinct addresses among keyed requests, without white space around them."""
    asked = keys.where("kind = 'address' AND key IS NOT NULL")
    return asked.select(trim_space(F.col("key")).alias("address")).distinct()


def payments(blocks: DataFrame, watched: DataFrame) -> DataFrame:
    """One row per output of decoded blocks and watched address that it lists."""
    txs = blocks.select("height", F.col("hash").alias("block_hash"), F.posexplode("tx").alias("tx_index", "tx"))
    outputs = txs.select(
        "height", "block_hash", "tx_index", F.col("tx.txid").alias("txid"), F.posexplode("tx.vout").alias("vout", "o")
    )
    listed = outputs.select("*", F.explode("o.addresses").alias("address")).join(watched, "address", "left_semi")
    key = ["address", "height", "block_hash", "tx_index", "txid", "vout"]
    value = F.sum(to_satoshi(F.col("o.value"))).cast("decimal(38,0)").alias("value")
    return listed.groupBy(*key).agg(value)


def block_status(headers: DataFrame, depth: int = STABLE_DEPTH) -> DataFrame:
    """(block_hash, status) of every accepted block."""
    blocks = can.latest_per_hash(headers).select("height", "hash")
    kept = can.canonical_blocks(headers).select("hash", F.lit(True).alias("kept"))
    top = headers.select(F.max("height")).scalar()
    status = F.when(F.col("kept").isNull(), "reversed").when(F.col("height") <= top - depth, "settled").otherwise("pending")
    return blocks.join(kept, "hash", "left").select(F.col("hash").alias("block_hash"), status.alias("status"))


def _last_status(state: ig.StreamState, before: int | None = None) -> DataFrame:
    """The status last written for each block."""
    rows = state.read("block-status", STATUS, before=before)
    return rows.groupBy("block_hash").agg(F.max_by("status", "batch").alias("status"))


def _report(state: ig.StreamState, watched: DataFrame, batch_id: int) -> None:
    headers = state.read("headers", ig.HEADER_SCHEMA, upto=batch_id)
    known = headers.where(F.col("batch") < batch_id).select("hash")
    landed = can.latest_per_hash(headers.where(F.col("batch") == batch_id)).join(known, "hash", "left_anti")
    docs = state.read("docs", f"{ig.DOCS_SCHEMA}, hbucket bigint").where(F.col("batch") == batch_id)
    new = docs.join(landed.select("delivery_id"), "delivery_id", "left_semi")
    state.write(payments(bd.decode_typed(new), watched), "payments", batch_id)

    before = _last_status(state, before=batch_id).withColumnRenamed("status", "before")
    now = block_status(headers.drop("batch")).join(before, "block_hash", "left")
    state.write(now.where(~F.col("status").eqNullSafe(F.col("before"))).drop("before"), "block-status", batch_id)
    changed = state.read("block-status", STATUS).where(F.col("batch") == batch_id).drop("batch")
    found = state.read("payments", PAYMENTS, upto=batch_id).drop("batch")
    state.write(found.join(changed, "block_hash"), "reports", batch_id)


def stream_deposits(spark: SparkSession, source: DataFrame, watched: DataFrame, state_path: str) -> ig.StreamState:
    """Report the payments of all documents that have landed, then stop; a rerun goes on from there."""
    return ig.run_ingest(
        spark, source, state_path, ig.StreamOptions(), then=lambda state, batch_id: _report(state, watched, batch_id)
    )


def reports(state: ig.StreamState) -> DataFrame:
    """Everything reported so far: payments with their status, by batch."""
    return state.read("reports", f"{PAYMENTS}, status string")


def deposits(state: ig.StreamState) -> DataFrame:
    """Every payment once, with the status it has now."""
    found = state.read("payments", PAYMENTS).drop("batch")
    return found.join(_last_status(state), "block_hash").select(*[x.split()[0] for x in PAYMENTS.split(", ")], "status")
