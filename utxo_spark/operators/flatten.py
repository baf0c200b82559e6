"""Flatten decoded blocks into header, transaction, input and output rows.

All of these are narrow: each block row explodes into its own rows inside the
task that holds it, so no operator here shuffles. The input and output rows
also carry their transaction's position and time, which lets the ledger
attribute credits and debits without joining back to the transactions.

Wire integers are unsigned 32-bit; a value past the signed range of the table
columns, or a total past the range of amounts, becomes NULL (and is then reported by the null audit) rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.functions.columns import SAT, SAT_SUM, epoch_to_ntz, to_satoshi


def _sat_total(vouts) -> F.Column:
    """The exact sum of output values, with room beyond the columns' own type."""
    zero = F.lit(0).cast(SAT_SUM)
    return F.aggregate(
        F.coalesce(vouts, F.array().cast("array<struct<value:decimal(30,8),addresses:array<string>>>")),
        zero,
        lambda acc, o: (acc + to_satoshi(o["value"])).cast(SAT_SUM),
    )


def block_headers(blocks: DataFrame) -> DataFrame:
    """One header row per block with counts and the exact output total.

    next_hash is left NULL: a node-supplied next hash is not trusted and the
    link is derived from the stored blocks instead.
    """
    zero = F.lit(0).cast(SAT_SUM)
    return blocks.select(
        F.col("height").try_cast("int").alias("height"),
        "hash",
        "prev_hash",
        F.lit(None).cast("string").alias("next_hash"),
        F.col("size").try_cast("int").alias("size"),
        epoch_to_ntz(F.col("time")).alias("time"),
        F.size("tx").cast("int").alias("transactions_count"),
        F.aggregate("tx", F.lit(0), lambda acc, x: acc + F.size(x["vin"])).cast("int").alias("inputs_count"),
        F.aggregate("tx", F.lit(0), lambda acc, x: acc + F.size(x["vout"])).cast("int").alias("outputs_count"),
        F.aggregate("tx", zero, lambda acc, x: (acc + _sat_total(x["vout"])).cast(SAT_SUM))
        .try_cast(SAT)
        .alias("outputs_total"),
    )


def _tx_rows(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        F.col("height").try_cast("int").alias("block_height"),
        epoch_to_ntz(F.col("time")).alias("time"),
        F.posexplode("tx").alias("index", "tx"),
    ).withColumn("index", F.col("index").cast("int"))


def flatten_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction: position, raw bytes, block time, counts, output total."""
    return _tx_rows(blocks).select(
        "block_height",
        "index",
        F.col("tx.txid").alias("txid"),
        F.unhex("tx.hex").alias("raw"),
        "time",
        F.size("tx.vin").cast("int").alias("inputs_count"),
        F.size("tx.vout").cast("int").alias("outputs_count"),
        _sat_total(F.col("tx.vout")).try_cast(SAT).alias("outputs_total"),
    )


def transaction_facts(blocks: DataFrame) -> DataFrame:
    """flatten_transactions without the raw bytes, for jobs that never need them."""
    return _tx_rows(blocks).select(
        "block_height",
        "index",
        F.col("tx.txid").alias("txid"),
        F.length(F.col("tx.hex")).alias("hex_length"),
        "time",
        F.size("tx.vin").cast("int").alias("inputs_count"),
        F.size("tx.vout").cast("int").alias("outputs_count"),
        _sat_total(F.col("tx.vout")).try_cast(SAT).alias("outputs_total"),
        F.exists("tx.vin", lambda i: i["coinbase"].isNotNull()).alias("has_coinbase"),
    )


def input_rows(blocks: DataFrame) -> DataFrame:
    """flatten_inputs plus the spending transaction's index and time."""
    return _tx_rows(blocks).select(
        "block_height",
        F.col("tx.txid").alias("txid"),
        F.col("index").alias("tx_index"),
        "time",
        F.posexplode("tx.vin").alias("vin", "i"),
    ).select(
        "block_height",
        "txid",
        F.col("vin").cast("int").alias("vin"),
        F.unhex("i.coinbase").alias("coinbase"),
        F.col("i.txid").alias("output_txid"),
        F.col("i.vout").try_cast("int").alias("output_vout"),
        "tx_index",
        "time",
    )


def output_rows(blocks: DataFrame) -> DataFrame:
    """flatten_outputs plus the paying transaction's index and time."""
    return _tx_rows(blocks).select(
        "block_height",
        F.col("tx.txid").alias("txid"),
        F.col("index").alias("tx_index"),
        "time",
        F.posexplode("tx.vout").alias("vout", "o"),
    ).select(
        "block_height",
        "txid",
        F.col("vout").cast("int").alias("vout"),
        to_satoshi(F.col("o.value")).alias("value"),
        F.col("o.addresses").alias("addresses"),
        "tx_index",
        "time",
    )


INPUT_COLUMNS = ["block_height", "txid", "vin", "coinbase", "output_txid", "output_vout"]
OUTPUT_COLUMNS = ["block_height", "txid", "vout", "value", "addresses"]


def flatten_inputs(blocks: DataFrame) -> DataFrame:
    """One row per input with its position and the outpoint it spends (NULL for coinbase)."""
    return input_rows(blocks).select(*INPUT_COLUMNS)


def flatten_outputs(blocks: DataFrame) -> DataFrame:
    """One row per output with its position, exact satoshi value and address list."""
    return output_rows(blocks).select(*OUTPUT_COLUMNS)


def explode_addresses(outputs: DataFrame) -> DataFrame:
    """One row per address entry of every output, each with the whole output value.

    An address listed twice gives two rows; outputs without addresses give none.
    Extra columns of the input (such as tx_index and time) are carried along.
    """
    extra = [c for c in outputs.columns if c not in OUTPUT_COLUMNS]
    return outputs.select(
        "block_height", "txid", "vout", F.explode("addresses").alias("address"), "value", *extra
    )
