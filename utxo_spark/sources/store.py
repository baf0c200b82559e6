"""The written index: nine Parquet tables and the identity they were built for.

Tables are range-partitioned and sorted before the write: facts by height,
ledger tables by address then height, so reads by height or address prune
files and row groups. Range partitioning samples the full sort key, which
spreads a hot address over several files instead of one.

An identity record (coin, chain, schema version, start height, stage) is
written beside the tables; a target whose recorded identity differs is
refused before anything is written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.config import DEFAULT_CHAIN, DEFAULT_COIN, SCHEMA_VERSION
from utxo_spark.functions.columns import pack_hash, unpack_hash

# Sort key of each table of a written index.
LAYOUT = {
    "blocks": ["height"],
    "txs": ["block_height", "index"],
    "inputs": ["block_height", "txid", "vin"],
    "outputs": ["block_height", "txid", "vout"],
    "transactions": ["block_height", "index"],
    "spends": ["spend_height", "output_txid", "input_txid"],
    "history": ["address", "block_height", "txid"],
    "unspent": ["address", "block_height", "txid", "vout"],
    "stats": ["address"],
}

# Columns of the tables that hold hashes.
HASHES = {"hash", "prev_hash", "next_hash", "txid", "input_txid", "output_txid"}

IDENTITY_SCHEMA = "coin string, chain string, version smallint, extra string, start_height bigint, stage string"


class IdentityMismatch(RuntimeError):
    """Raised when a target index was built for another coin, chain, version or start."""


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Falls back to the SQL warehouse location when no checkpoint folder is set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/utxo_spark/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a frame; Zstandard halves the hex text of hashes, which Snappy leaves as it is."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one index table laid out by its keys. Its hashes are packed while they are shuffled, which keeps their order."""
    keys = LAYOUT[name]
    hashes = [c for c in df.columns if c in HASHES]
    out = df.withColumns({c: pack_hash(F.col(c)) for c in hashes})
    if name == "spends":
        out = out.withColumn("spend_height", F.coalesce("output_block_height", "input_block_height"))
    out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_parquet(out.withColumns({c: unpack_hash(F.col(c)) for c in hashes}).select(*df.columns), f"{path}/{name}")


def read_identity(spark: SparkSession, path: str) -> dict | None:
    try:
        row = spark.read.schema(IDENTITY_SCHEMA).parquet(f"{path}/_identity").first()
    except AnalysisException as error:
        # Only a missing record means that nothing was built yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else row.asDict()


def check_identity(
    spark: SparkSession,
    path: str,
    coin: str = DEFAULT_COIN,
    chain: str = DEFAULT_CHAIN,
    version: int = SCHEMA_VERSION,
    start_height: int = 0,
) -> None:
    """Refuse a target whose recorded identity differs; a target never built passes."""
    found = read_identity(spark, path)
    if found is None or found.get("stage") is None:
        return
    wanted = {"coin": coin, "chain": chain, "version": version, "start_height": start_height}
    for field, value in wanted.items():
        if found[field] != value:
            raise IdentityMismatch(f"index at {path} records {field}={found[field]!r}, expected {value!r}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write one index table to a fresh shared folder, laid out for reads, and return it read back."""
    path = shared_folder(df.sparkSession, name)
    write_table(df, path, name)
    return df.sparkSession.read.parquet(f"{path}/{name}")


def read_index(spark: SparkSession, path: str, names=None) -> dict[str, DataFrame]:
    """The tables of a written index, by name."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in (names or LAYOUT)}


def staged(spark: SparkSession, tables: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """Write tables to a fresh shared folder and read them back, cutting their lineage."""
    path = shared_folder(spark, name)
    for table, df in tables.items():
        write_parquet(df, f"{path}/{table}")
    return {table: spark.read.parquet(f"{path}/{table}") for table in tables}


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame with a reliable checkpoint in the shared checkpoint folder.

    When the session names no checkpoint folder, one is set under the SQL
    warehouse location first.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        base = df.sparkSession.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{base.rstrip('/')}/utxo_spark-checkpoints")
    return df.checkpoint(eager=True)
