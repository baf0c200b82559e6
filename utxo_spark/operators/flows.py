"""Money over time and between addresses, from the address ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Heights whose rows of one address are summed in one task.
SLICE_HEIGHTS = 64
BALANCE = "decimal(38,0)"


def address_balance_history(history: DataFrame, slice_heights: int = SLICE_HEIGHTS) -> DataFrame:
    """The ledger rows with the address's balance after each of them.

    Rows of an address are ordered by block_height and tx_index, NULLs last,
    then time, then txid. Each row is summed with the earlier rows of its slice
    of ``slice_heights`` heights, and what the address held before the slice is
    added, so no task sorts the whole ledger of a hot address. Unconfirmed rows
    (NULL height) are one slice, after all others. A balance below 0 is kept.
    """
    moved = (F.col("received").cast(BALANCE) - F.col("sent")).cast(BALANCE)
    rows = history.withColumn("slice", F.floor(F.col("block_height") / slice_heights)).withColumn("moved", moved)
    order = [F.col(c).asc_nulls_last() for c in ("block_height", "tx_index", "time", "txid")]
    inside = Window.partitionBy("address", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("address").orderBy(F.col("slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("address", "slice")
        .agg(F.sum("moved").alias("total"))
        .select(
            F.col("address").alias("holder"),
            F.col("slice").alias("from_slice"),
            F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
        )
    )
    return (
        rows.withColumn("within", F.sum("moved").over(inside))
        .join(before, F.col("address").eqNullSafe(F.col("holder")) & F.col("slice").eqNullSafe(F.col("from_slice")))
        .select(*history.columns, (F.col("before") + F.col("within")).cast(BALANCE).alias("balance"))
    )


def payment_graph(history: DataFrame) -> DataFrame:
    """One row per (payer, payee): in how many transactions, how much, first and last when.

    Every address that a transaction debits pays every other address that it
    credits. Each payer is given the payee's whole amount, as every address of
    a shared output is given its whole value. Unconfirmed rows are left out.
    """
    payers = history.where("sent > 0").select("block_height", "txid", F.col("address").alias("payer"))
    payees = history.where("received > 0").select("block_height", "txid", F.col("address").alias("payee"), "received", "time")
    return (
        payers.join(payees, ["block_height", "txid"])
        .where(F.col("payer") != F.col("payee"))
        .groupBy("payer", "payee")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("received").cast(BALANCE).alias("value"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
