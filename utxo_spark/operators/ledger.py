"""The spend link and the address ledger derived from it.

Shuffles, in order: the outpoint join (keyed by output txid and vout, no hot
keys because coinbase inputs are split off before it), the per-transaction
input totals, and the per-address aggregates. Hot addresses only meet
aggregations, whose partial (map-side) step absorbs the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.functions.columns import SAT, pack_hash, sat_sum, unpack_hash

SPEND_COLUMNS = [
    "input_block_height",
    "input_txid",
    "input_vin",
    "coinbase",
    "output_block_height",
    "output_txid",
    "output_vout",
    "value",
    "addresses",
]

STATS_COLUMNS = [
    "address",
    "count_history_confirmed",
    "count_history_unconfirmed",
    "count_unspent_confirmed",
    "count_unspent_unconfirmed",
    "received_confirmed",
    "received_unconfirmed",
    "sent_confirmed",
    "sent_unconfirmed",
]

HISTORY_COLUMNS = ["address", "block_height", "txid", "tx_index", "time", "received", "sent"]
UNSPENT_COLUMNS = ["address", "block_height", "txid", "vout", "value"]


def link_spends(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Pair every output with each input that spends it, keeping lone rows.

    A row is a matched pair, an unspent output (input side NULL) or a lone
    input (output side NULL, its outpoint dropped). Height plays no part, so
    spends inside one block match. When the inputs carry tx_index and time,
    they are kept as input_tx_index and input_time for the ledger.

    The full outer join this describes is run as a left join (each input with
    its output, if any) and an anti join (unspent outputs): adaptive execution can
    split a skewed partition of each of those, which it cannot do for a full outer
    join, so even an outpoint named by a large share of all inputs is spread over
    tasks. Both read the same shuffle of the outputs. Hashes are packed on the way.
    Coinbase inputs never match and would all hash to one key, so they bypass the
    joins and are appended as lone inputs.
    """
    extra = [c for c in ("tx_index", "time") if c in inputs.columns]
    keep = SPEND_COLUMNS + [f"input_{c}" for c in extra]
    own = [F.col("block_height").alias("input_block_height"), F.col("vin").alias("input_vin"), "coinbase"]
    own += [F.col(c).alias(f"input_{c}") for c in extra]
    # Keys are never NULL, so that both joins see the same outputs; a missing part matches nothing.
    spending = inputs.where(F.col("coinbase").isNull()).select(
        *own,
        pack_hash(F.col("txid")).alias("input_id"),
        F.coalesce(pack_hash(F.col("output_txid")), F.unhex(F.lit("00"))).alias("spent_id"),
        F.coalesce("output_vout", F.lit(-1)).alias("spent_vout"),
    )
    outs = outputs.select(
        F.col("block_height").alias("output_block_height"),
        F.coalesce(pack_hash(F.col("txid")), F.unhex(F.lit("01"))).alias("output_id"),
        F.coalesce("vout", F.lit(-2)).alias("output_vout"),
        "value",
        "addresses",
    )
    cond = (outs["output_id"] == spending["spent_id"]) & (outs["output_vout"] == spending["spent_vout"])
    output_txid, input_txid = unpack_hash(F.col("output_id")), unpack_hash(F.col("input_id"))
    linked = spending.join(outs, cond, "left").withColumns({"output_txid": output_txid, "input_txid": input_txid}).select(*keep)
    unspent = outs.join(spending, cond, "left_anti").withColumn("output_txid", output_txid)
    coinbase = inputs.where(F.col("coinbase").isNotNull()).select(*own, F.col("txid").alias("input_txid"))

    def padded(df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(c) if c in df.columns else F.lit(None).cast(linked.schema[c].dataType).alias(c) for c in keep]
        )

    return linked.unionByName(padded(unspent)).unionByName(padded(coinbase))


def resolve_inputs(spends: DataFrame) -> DataFrame:
    """Inputs that found their output, with that output's value and addresses."""
    extra = [c for c in ("input_tx_index", "input_time") if c in spends.columns]
    return spends.where(F.col("input_txid").isNotNull() & F.col("output_txid").isNotNull()).select(
        F.col("input_block_height").alias("block_height"),
        F.col("input_txid").alias("txid"),
        F.col("input_vin").alias("vin"),
        "output_txid",
        "output_vout",
        "value",
        "addresses",
        *extra,
    )


def input_totals(resolved: DataFrame) -> DataFrame:
    """Sum of resolved input values per spending transaction."""
    return resolved.groupBy("block_height", "txid").agg(sat_sum("value").try_cast(SAT).alias("inputs_total"))


def transaction_totals(txs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Transactions with inputs_total added; 0 when no input resolved."""
    totals = input_totals(resolved)
    return txs.join(totals, ["block_height", "txid"], "left").select(
        "block_height",
        "index",
        "txid",
        "raw",
        "time",
        "inputs_count",
        F.coalesce("inputs_total", F.lit(0).cast(SAT)).alias("inputs_total"),
        "outputs_count",
        "outputs_total",
    )


def link_next_hash(blocks: DataFrame) -> DataFrame:
    """Each block's next_hash: the hash of the stored block at height + 1, never across a gap."""
    above = blocks.select((F.col("height") - 1).alias("height"), F.col("hash").alias("next_hash"))
    return blocks.select("height", "hash").join(above, "height", "left")


def block_totals(headers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Headers with derived next-hash links and summed input and output totals.

    The output total is already exact in the header; the input total is the
    sum of inputs_total over the block's rows of transaction_totals, so a
    transaction that a block lists twice counts twice, as its outputs do.
    """
    links = link_next_hash(headers.select("height", "hash")).select("height", "next_hash")
    ins = transactions.groupBy(F.col("block_height").alias("height")).agg(
        sat_sum("inputs_total").try_cast(SAT).alias("inputs_total")
    )
    return (
        headers.drop("next_hash")
        .join(links, "height", "left")
        .join(ins, "height", "left")
        .select(
            "height",
            "hash",
            "prev_hash",
            "next_hash",
            "size",
            "time",
            "transactions_count",
            "inputs_count",
            F.coalesce("inputs_total", F.lit(0).cast(SAT)).alias("inputs_total"),
            "outputs_count",
            "outputs_total",
        )
    )


def history_entries(credits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every amount an address received or sent, with its transaction's packed id.

    credits: explode_addresses rows carrying the paying transaction's
    tx_index and time. resolved: resolve_inputs rows carrying the spending
    transaction's input_tx_index and input_time. Every listed address of a
    spent output is debited its whole value, a repeated address twice.
    """
    zero = F.lit(0).cast(SAT)
    cr = credits.select(
        "address", "block_height", "txid", "tx_index", "time", F.col("value").alias("received"), zero.alias("sent")
    )
    de = resolved.select(
        F.explode("addresses").alias("address"),
        "block_height",
        "txid",
        F.col("input_tx_index").alias("tx_index"),
        F.col("input_time").alias("time"),
        zero.alias("received"),
        F.col("value").alias("sent"),
    )
    return cr.unionByName(de).withColumn("id", pack_hash(F.col("txid"))).drop("txid")


def sum_entries(entries: DataFrame) -> DataFrame:
    """One history row per (address, block_height, txid) of history_entries."""
    return (
        entries.groupBy("address", "block_height", "id")
        .agg(
            F.min("tx_index").alias("tx_index"),
            F.min("time").alias("time"),
            F.sum("received").try_cast(SAT).alias("received"),
            F.sum("sent").try_cast(SAT).alias("sent"),
        )
        .withColumn("txid", unpack_hash(F.col("id")))
        .select(*HISTORY_COLUMNS)
    )


def address_history(credits: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per (address, block_height, txid) with gross received and sent."""
    return sum_entries(history_entries(credits, resolved))


def address_unspent(spends: DataFrame) -> DataFrame:
    """One row per address entry of every output that no input spends."""
    return spends.where(F.col("output_txid").isNotNull() & F.col("input_txid").isNull()).select(
        F.explode("addresses").alias("address"),
        F.col("output_block_height").alias("block_height"),
        F.col("output_txid").alias("txid"),
        F.col("output_vout").alias("vout"),
        "value",
    )


def history_totals(history: DataFrame) -> DataFrame:
    """Per address: history counts and received and sent totals, split by confirmation.

    A NULL block_height marks an unconfirmed row.
    """
    conf = F.col("block_height").isNotNull()
    zero = F.lit(0).cast(SAT)

    def part(c: str, confirmed: bool):
        keep = conf if confirmed else ~conf
        return F.coalesce(F.sum(F.when(keep, F.col(c))), zero).try_cast(SAT)

    return history.groupBy("address").agg(
        F.count_if(conf).cast("int").alias("count_history_confirmed"),
        F.count_if(~conf).cast("int").alias("count_history_unconfirmed"),
        part("received", True).alias("received_confirmed"),
        part("received", False).alias("received_unconfirmed"),
        part("sent", True).alias("sent_confirmed"),
        part("sent", False).alias("sent_unconfirmed"),
    )


def unspent_counts(unspent: DataFrame) -> DataFrame:
    """Unspent rows per address, split by confirmation; equal rows each count."""
    conf = F.col("block_height").isNotNull()
    return unspent.groupBy("address").agg(
        F.count_if(conf).cast("int").alias("count_unspent_confirmed"),
        F.count_if(~conf).cast("int").alias("count_unspent_unconfirmed"),
    )


def address_stats(history: DataFrame, unspent: DataFrame) -> DataFrame:
    """History totals joined to unspent counts; addresses with nothing unspent get 0."""
    return (
        history_totals(history)
        .join(unspent_counts(unspent), "address", "left")
        .select(
            "address",
            "count_history_confirmed",
            "count_history_unconfirmed",
            F.coalesce("count_unspent_confirmed", F.lit(0)).cast("int").alias("count_unspent_confirmed"),
            F.coalesce("count_unspent_unconfirmed", F.lit(0)).cast("int").alias("count_unspent_unconfirmed"),
            "received_confirmed",
            "received_unconfirmed",
            "sent_confirmed",
            "sent_unconfirmed",
        )
    )
