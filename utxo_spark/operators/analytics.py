"""Questions asked of the built index: rankings, balances, fees and activity.

Rankings use a distributed top-k (``orderBy(...).limit(k)``) and number the
k survivors afterwards, so no window ever runs over a whole table in one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxo_spark.functions.columns import SAT, SAT_SUM, sat_sum


def _ranked(top: DataFrame, *order) -> DataFrame:
    """Number the rows of an already limited frame 1..k in the given order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_receivers(stats: DataFrame, k: int = 100) -> DataFrame:
    """The k addresses with the greatest confirmed receipts, ties by address."""
    order = [F.col("received_confirmed").desc(), F.col("address").asc()]
    top = stats.orderBy(*order).limit(k)
    return _ranked(top, *order).select(
        "rank",
        "address",
        F.col("received_confirmed").alias("received"),
        F.col("count_unspent_confirmed").alias("count_unspent"),
        F.col("count_history_confirmed").alias("count_history"),
    )


def address_balances(stats: DataFrame, unspent: DataFrame) -> DataFrame:
    """Balance and unspent-output count of every address in the stats table."""
    per = unspent.groupBy("address").agg(
        sat_sum("value").alias("balance"), F.count("*").alias("unspent_outputs")
    )
    return (
        stats.select("address")
        .join(per, "address", "left")
        .select(
            "address",
            F.coalesce("balance", F.lit(0).cast(SAT_SUM)).alias("balance"),
            F.coalesce("unspent_outputs", F.lit(0)).cast("bigint").alias("unspent_outputs"),
        )
    )


def richest_addresses(balances: DataFrame, k: int = 100) -> DataFrame:
    """The k largest balances with each one's share of all balances."""
    total = balances.select(F.sum("balance")).scalar()
    order = [F.col("balance").desc(), F.col("address").asc()]
    top = balances.orderBy(*order).limit(k)
    return _ranked(top, *order).select(
        "rank",
        "address",
        "balance",
        "unspent_outputs",
        F.when(total != 0, F.col("balance").cast("double") / total.cast("double")).alias("share"),
    )


def priced_transactions(transactions: DataFrame, inputs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Transactions with no coinbase input whose every input resolved.

    transactions needs block_height, index, txid, inputs_count, inputs_total,
    outputs_total and a size column; an input counts as resolved when it has
    at least one resolve_inputs row.
    """
    coinbase_tx = inputs.where(F.col("coinbase").isNotNull()).select("block_height", "txid").distinct()
    resolved_n = (
        resolved.select("block_height", "txid", "vin")
        .distinct()
        .groupBy("block_height", "txid")
        .agg(F.count("*").alias("resolved_inputs"))
    )
    # A transaction without inputs has every input resolved, so it is priced too.
    return (
        transactions.join(coinbase_tx, ["block_height", "txid"], "left_anti")
        .join(resolved_n, ["block_height", "txid"], "left")
        .where(F.coalesce(F.col("resolved_inputs"), F.lit(0)) == F.col("inputs_count"))
    )


def transaction_fees(transactions: DataFrame, inputs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fee and fee rate of every fully resolved non-coinbase transaction."""
    priced = priced_transactions(transactions, inputs, resolved)
    fee = (F.col("inputs_total") - F.col("outputs_total")).cast(SAT)
    return priced.select(
        "block_height",
        "index",
        "txid",
        fee.alias("fee"),
        F.col("size").cast("int").alias("size"),
        F.try_divide(fee.cast("double"), F.col("size").cast("double")).alias("fee_rate"),
    )


def overspending_transactions(transactions: DataFrame, inputs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fully resolved non-coinbase transactions paying out more than they take in."""
    priced = priced_transactions(transactions, inputs, resolved)
    return priced.where(F.col("outputs_total") > F.col("inputs_total")).select(
        "block_height",
        "index",
        "txid",
        "inputs_total",
        "outputs_total",
        (F.col("outputs_total") - F.col("inputs_total")).cast(SAT).alias("excess"),
    )


def block_fee_summary(blocks: DataFrame, transactions: DataFrame, fees: DataFrame) -> DataFrame:
    """Per block: fees, priced and unpriced transaction counts, coinbase payout, median fee rate.

    transactions needs block_height, txid, outputs_total and has_coinbase.
    """
    per_fee = fees.groupBy(F.col("block_height").alias("height")).agg(
        sat_sum("fee").alias("fees"),
        F.count("*").alias("priced"),
        F.median("fee_rate").alias("median_fee_rate"),
    )
    per_tx = transactions.groupBy(F.col("block_height").alias("height")).agg(
        F.count_if(~F.col("has_coinbase")).alias("non_coinbase"),
        F.coalesce(F.sum(F.when(F.col("has_coinbase"), F.col("outputs_total"))), F.lit(0))
        .cast(SAT_SUM)
        .alias("coinbase_out"),
    )
    return (
        blocks.select("height", "transactions_count")
        .join(per_fee, "height", "left")
        .join(per_tx, "height", "left")
        .select(
            "height",
            "transactions_count",
            F.coalesce("fees", F.lit(0).cast(SAT_SUM)).alias("fees"),
            F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"),
            (F.coalesce("non_coinbase", F.lit(0)) - F.coalesce("priced", F.lit(0))).cast("bigint").alias("unpriced"),
            F.coalesce("coinbase_out", F.lit(0).cast(SAT_SUM)).alias("coinbase_out"),
            "median_fee_rate",
        )
    )


def daily_chain_activity(blocks: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per UTC day of block time: blocks, transactions, outputs, value and receiving addresses.

    The distinct count runs as a two-level aggregation (day and address first),
    so a hot address is collapsed before anything is counted.
    """
    day_of = blocks.select("height", F.to_date("time").alias("day"))
    per_day = blocks.groupBy(F.to_date("time").alias("day")).agg(
        F.count("*").alias("blocks"),
        F.sum("transactions_count").cast("bigint").alias("transactions"),
        F.sum("outputs_count").cast("bigint").alias("outputs"),
        sat_sum("outputs_total").alias("outputs_total"),
    )
    receivers = (
        addresses.select(F.col("block_height").alias("height"), "address")
        .join(day_of, "height")
        .select("day", "address")
        .distinct()
        .groupBy("day")
        .agg(F.count("*").alias("receiving_addresses"))
    )
    return per_day.join(receivers, "day", "left").select(
        "day",
        "blocks",
        "transactions",
        "outputs",
        "outputs_total",
        F.coalesce("receiving_addresses", F.lit(0)).cast("bigint").alias("receiving_addresses"),
    )


def address_first_last_seen(history: DataFrame) -> DataFrame:
    """Per address: first and last height and time, and row counts by direction."""
    return history.groupBy("address").agg(
        F.min("block_height").alias("first_height"),
        F.max("block_height").alias("last_height"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("transactions"),
        F.count_if(F.col("received") > 0).alias("receiving"),
        F.count_if(F.col("sent") > 0).alias("spending"),
    )


def output_spend_delay(spends: DataFrame) -> DataFrame:
    """Histogram of blocks between an output and the input that spends it."""
    pairs = spends.where(F.col("input_txid").isNotNull() & F.col("output_txid").isNotNull())
    return pairs.groupBy(
        (F.col("input_block_height") - F.col("output_block_height")).cast("int").alias("delay")
    ).agg(F.count("*").alias("pairs"), sat_sum("value").alias("value"))


def coinbase_payees(outputs: DataFrame, canonical: DataFrame) -> DataFrame:
    """Addresses paid by coinbase transactions (index 0) and their share of blocks.

    outputs needs block_height, tx_index, address and value (explode_addresses
    rows with the paying transaction's index).
    """
    n_blocks = canonical.select(F.count("*")).scalar()
    paid = outputs.where(F.col("tx_index") == 0)
    per = paid.groupBy("address").agg(
        F.countDistinct("block_height").alias("blocks"),
        sat_sum("value").alias("reward"),
    )
    return per.select(
        "address",
        "blocks",
        "reward",
        (F.col("blocks").cast("double") / n_blocks.cast("double")).alias("block_share"),
    )


def balance_consistency_check(stats: DataFrame, unspent: DataFrame) -> DataFrame:
    """Addresses whose ledger balance (received - sent) differs from their unspent sum."""
    per = unspent.groupBy("address").agg(sat_sum("value").alias("unspent_balance"))
    ledger = (
        F.col("received_confirmed") + F.col("received_unconfirmed") - F.col("sent_confirmed") - F.col("sent_unconfirmed")
    ).cast(SAT_SUM)
    return (
        stats.join(per, "address", "left")
        .select(
            "address",
            ledger.alias("ledger_balance"),
            F.coalesce("unspent_balance", F.lit(0).cast(SAT_SUM)).alias("unspent_balance"),
        )
        .where(F.col("ledger_balance") != F.col("unspent_balance"))
        .select(
            "address",
            "ledger_balance",
            "unspent_balance",
            (F.col("ledger_balance") - F.col("unspent_balance")).cast(SAT_SUM).alias("difference"),
        )
    )


def utxo_balances(unspent: DataFrame) -> DataFrame:
    """Balance and output count per address of an unspent-output set."""
    return unspent.groupBy("address").agg(sat_sum("value").alias("balance"), F.count("*").alias("outputs"))


def approx_distinct_addresses(addresses: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct receiving addresses."""
    return addresses.agg(F.approx_count_distinct("address", rsd).cast("double").alias("distinct_addresses"))


QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_output_value_quantiles(outputs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of output values; every reported value occurs in the data.

    With accuracy a, the rank error is at most n / a.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = outputs.agg(F.percentile_approx("value", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast(SAT).alias("value")
    )


def heavy_receivers(addresses: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Addresses listed in at least ``threshold`` of all output listings.

    Counts come from a partial-then-final aggregation, so a hot address is
    summed map-side before the shuffle; the threshold lies between the
    must-report and must-not-report fractions (1% and 0.5%).
    """
    total = addresses.select(F.count("*")).scalar()
    per = addresses.groupBy("address").agg(F.count("*").alias("listings"))
    return per.where(F.col("listings") >= total * threshold).select(
        "address", F.col("listings").cast("double").alias("listings")
    )


# Age bands of unspent outputs, in blocks below the best block: lower bound and label.
AGE_BANDS = [
    (0, "under 6 blocks"),
    (6, "6 blocks to 1 day"),
    (144, "1 day to 1 week"),
    (1008, "1 week to 1 month"),
    (4320, "1 month to 1 year"),
    (52560, "1 year or more"),
]


def unspent_age_profile(spends: DataFrame, best_height: int) -> DataFrame:
    """Count and value of unspent outputs by age band below the best block.

    Ages are counted per output (not per address entry); an output in the
    best block has age 0.
    """
    age = F.lit(best_height) - F.col("output_block_height")
    band = F.lit(None).cast("int")
    for i, (low, _) in enumerate(AGE_BANDS):
        band = F.when(age >= low, F.lit(i)).otherwise(band)
    labels = F.array(*[F.lit(label) for _, label in AGE_BANDS])
    lows = F.array(*[F.lit(low) for low, _ in AGE_BANDS])
    unspent = spends.where(F.col("output_txid").isNotNull() & F.col("input_txid").isNull())
    return (
        unspent.groupBy(band.alias("band"))
        .agg(F.count("*").alias("outputs"), sat_sum("value").alias("value"))
        .select(
            F.element_at(labels, F.col("band") + 1).alias("age_band"),
            F.element_at(lows, F.col("band") + 1).cast("bigint").alias("min_age"),
            "outputs",
            "value",
        )
    )


def peer_landing_delay(accepted: DataFrame, canonical: DataFrame, headers: DataFrame) -> DataFrame:
    """Per peer, how long after its block time each chosen delivery landed.

    Delay is landed_at minus block time in seconds, over the deliveries the
    canonical choice kept; quantiles come from a percentile sketch.
    """
    chosen = canonical.select("delivery_id", F.col("height").try_cast("int").alias("height"))
    rows = (
        accepted.select("delivery_id", "peer", "landed_at")
        .join(chosen, "delivery_id")
        .join(headers.select("height", F.col("time").alias("block_time")), "height")
        .select(
            "peer",
            (
                F.unix_micros("landed_at")
                - F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', block_time)")
            ).alias("delay_us"),
        )
        .select("peer", (F.col("delay_us") / 1_000_000).alias("delay"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9], 10_000)
    return rows.groupBy("peer").agg(
        F.count("*").alias("blocks"),
        q[0].cast("double").alias("median_delay_s"),
        q[1].cast("double").alias("p90_delay_s"),
        F.max("delay").cast("double").alias("max_delay_s"),
    )


# Sub-groups a day's transactions are split into before ranking.
TOP_SALTS = 64


def largest_transactions(transactions: DataFrame, k: int = 10, salts: int = TOP_SALTS) -> DataFrame:
    """The k transactions moving the most value on each UTC day of block time.

    A day can hold a large share of all transactions, so it is never ranked
    in one task: each day is split by a hash of the txid into sub-groups,
    the k largest of every sub-group are kept, and only those candidates
    (at most k per sub-group) are ranked per day. Ties go to the lower
    (block_height, index). transactions needs block_height, index, txid,
    time, inputs_total, outputs_total and size.
    """
    order = [F.col("outputs_total").desc(), F.col("block_height").asc(), F.col("index").asc()]
    day = transactions.withColumn("day", F.to_date("time")).withColumn(
        "salt", F.pmod(F.xxhash64("txid", "block_height", "index"), F.lit(salts))
    )
    local = day.withColumn("r", F.row_number().over(Window.partitionBy("day", "salt").orderBy(*order)))
    candidates = local.where(F.col("r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    fee = F.when(F.col("has_coinbase"), F.lit(None)).otherwise(F.col("inputs_total") - F.col("outputs_total"))
    return ranked.where(F.col("rank") <= k).select(
        "day",
        F.col("rank").cast("int").alias("rank"),
        "block_height",
        "index",
        "txid",
        "outputs_total",
        fee.cast("decimal(38,0)").alias("fee"),
        F.try_divide(fee.cast("double"), F.col("size").cast("double")).alias("fee_rate"),
    )
