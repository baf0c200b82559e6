"""What differs between two versions of an index, to review a rebuild before readers switch to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.sources import store as st

KEYS = {
    "blocks": ["height"],
    "txs": ["block_height", "index"],
    "transactions": ["block_height", "index"],
    "inputs": ["block_height", "txid", "vin"],
    "outputs": ["block_height", "txid", "vout"],
    "history": ["address", "block_height", "txid"],
    "unspent": ["address", "txid", "vout"],
    "stats": ["address"],
}


def _joined(*columns: str | Column) -> Column:
    return F.concat_ws(":", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns])


def _key(table: str) -> Column:
    if table != "spends":
        return _joined(*KEYS[table])
    # A spend is known by its output, or by its input if the output is not stored.
    return F.when(F.col("output_txid").isNotNull(), _joined(F.lit("out"), "output_txid", "output_vout")).otherwise(
        _joined(F.lit("in"), "input_txid", "input_vin")
    )


def _digested(df: DataFrame, *columns: Column) -> DataFrame:
    """The digest of each whole row, 16 bytes, beside the given columns."""
    row = F.sha2(F.to_json(F.struct(*sorted(df.columns))), 256)
    return df.select(F.unhex(F.substring(row, 1, 32)).alias("row"), *columns)


def table_diff(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """(table_name, key, change, rows) of one table.

    Equal rows cancel one by one. Of a key's other rows, as many as both
    versions have are changed; the surplus is removed or added.

    All rows are shuffled as digests alone. Keys are made only for rows that did
    not cancel, whose digests are written first, so that a few of them are sent to the tables.
    """
    counted = _digested(old, F.lit(1).alias("n")).unionByName(_digested(new, F.lit(-1).alias("n")))
    surplus = counted.groupBy("row").agg(F.sum("n").alias("surplus")).where("surplus != 0")
    surplus = st.staged(old.sparkSession, {table: surplus}, "differing")[table]
    key = _key(table).alias("key")
    keyed = _digested(old, key).unionByName(_digested(new, key)).join(surplus, "row").distinct()
    left = keyed.groupBy("key").agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("old"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("new")
    )
    both = F.least("old", "new")
    kinds = {"changed": both, "removed": F.col("old") - both, "added": F.col("new") - both}
    changes = F.explode(F.array(*[F.struct(F.lit(kind).alias("change"), n.alias("rows")) for kind, n in kinds.items()]))
    return left.select("key", changes.alias("c")).select(F.lit(table).alias("table_name"), "key", "c.change", "c.rows").where("rows > 0")


def index_diff(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The changes of all tables that two written index versions share."""
    return reduce(DataFrame.unionByName, [table_diff(old[name], new[name], name) for name in old])
