"""A stored index that later runs reopen, extend and read by key.

    index = StoredIndex.create(spark, folder)        # once
    index.add(docs)                                  # first build
    index = StoredIndex.open(spark, folder)          # in any later run
    index.add(docs)                                  # only what landed since
    index.answer(keys)                               # a batch of keyed requests

The folder holds the identity of the index, the verdict on every delivery seen,
and one folder per version with the nine tables. A version counts once its row
in ``_versions`` is written, so a run that dies half-way leaves the one before.

The tables lie as they were derived, and finding a txid in them means reading all
of them. So the first batch of requests to a version leaves narrow copies of the
tables that requests read, cut into buckets by a hash of the key. Each batch opens
the buckets of its keys only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.config import DEFAULT_CHAIN, DEFAULT_COIN, SCHEMA_VERSION
from utxo_spark.functions.columns import normalise_hash_key, pack_hash, trim_space, unpack_hash
from utxo_spark.operators import canonical as can
from utxo_spark.operators import ledger as lg
from utxo_spark.operators import reads as rd
from utxo_spark.plans import build as bl
from utxo_spark.plans import maintain as mt
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import store as st

# Rows per bucket of a keyed copy.
BUCKET_ROWS = 2_000_000
KINDS = ("block_hash", "height", "txid", "outpoint", "address")

# The key of each keyed copy.
KEYED = {"transactions": "txid", "history": "txid", "spends": "output_txid", "stats": "address"}

# The tables with files of their own; txs is read from the transactions.
STORED = [name for name in bl.INDEX_TABLES if name != "txs"]

VERDICTS = "delivery_id bigint, landed_at timestamp, peer string, reason string, height bigint, hash string, prev_hash string"
VERSIONS = "version long"
COPIES = "version long, folder string, buckets map<string,long>"


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class StoredIndex:
    """The index stored at ``path``; its start height bounds the blocks it takes in."""

    def __init__(self, spark: SparkSession, path: str, start_height: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.start_height = start_height

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, coin: str = DEFAULT_COIN, chain: str = DEFAULT_CHAIN, start_height: int = 0
    ) -> StoredIndex:
        """An empty index. A folder that holds an index already is refused."""
        if st.read_identity(spark, path) is not None:
            raise st.IdentityMismatch(f"{path} holds an index already; open it instead")
        row = (coin, chain, SCHEMA_VERSION, None, start_height, "created")
        spark.createDataFrame([row], st.IDENTITY_SCHEMA).coalesce(1).write.parquet(f"{path}/_identity")
        return cls(spark, path, start_height)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, coin: str = DEFAULT_COIN, chain: str = DEFAULT_CHAIN, start_height: int = 0
    ) -> StoredIndex:
        """The index of an earlier run, refused if it was made for something else."""
        if st.read_identity(spark, path) is None:
            raise st.IdentityMismatch(f"{path} holds no index")
        st.check_identity(spark, path, coin, chain, SCHEMA_VERSION, start_height)
        return cls(spark, path, start_height)

    def _rows(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _latest(self):
        """The newest whole version, or None."""
        return self._rows("_versions", VERSIONS).agg(F.max("version")).first()[0]

    def tables(self) -> dict[str, DataFrame]:
        """The nine tables of the newest version."""
        return self._tables(self._latest())

    def _tables(self, version: int) -> dict[str, DataFrame]:
        tables = st.read_index(self.spark, f"{self.path}/version={version}", STORED)
        tables["spends"] = tables["spends"].select(*lg.SPEND_COLUMNS)
        return tables | {"txs": bl.txs_of(tables["transactions"])}

    def quarantine(self) -> DataFrame:
        """The faulty deliveries seen so far, with the first rule each breaks."""
        return self._rows("_verdicts", VERDICTS).where("reason IS NOT NULL").select("delivery_id", "reason")

    def _verdicts(self, version: int) -> DataFrame:
        return self._rows("_verdicts", f"{VERDICTS}, version long").where(F.col("version") <= version).drop("version")

    def unseen(self, docs: DataFrame, version: int) -> DataFrame:
        """The deliveries that no version before this one has seen."""
        # One number per delivery: sent to the documents, they spare a shuffle of all texts.
        seen = F.broadcast(self._verdicts(version - 1).select("delivery_id"))
        return docs.join(seen, "delivery_id", "left_anti")

    def add(self, docs: DataFrame) -> bool:
        """Bring the index up to date with ``docs``; False if it was.

        Only deliveries not seen before are classified, and only blocks that the
        tables lack are decoded: new ones, and from the lowest replaced block on
        all. The tables then equal a build over all documents.
        """
        latest = self._latest()
        version = 0 if latest is None else latest + 1
        bl.stage(bd.delivery_verdicts(self.unseen(docs, version)), f"{self.path}/_verdicts/version={version}")
        accepted = self._verdicts(version).where("reason IS NULL").drop("reason")
        chosen = st.cut_lineage(can.canonical_blocks(accepted).where(F.col("height") >= self.start_height))

        folder = f"{self.path}/version={version}"
        if latest is None:
            bl.write_version(self.spark, bl.stage(can.canonical_content(docs, chosen), f"{folder}/_stage/new"), folder)
        else:
            tables = self._tables(latest)
            stored = tables["blocks"].select(F.col("height").cast("long").alias("height"), F.col("hash").alias("old"))
            both = chosen.join(stored, "height", "left")
            replaced = both.where(F.col("old") != F.col("hash")).agg(F.min("height")).first()[0]
            lacking = F.col("old").isNull() if replaced is None else F.col("old").isNull() | (F.col("height") >= replaced)
            missing = st.cut_lineage(both.where(lacking).drop("old"))
            # Bounds that the scan of the documents can skip files and row groups by.
            first, last = missing.agg(F.min("delivery_id"), F.max("delivery_id")).first()
            if first is None:
                return False
            content = can.canonical_content(docs.where(F.col("delivery_id").between(first, last)), missing)
            if replaced is not None:
                tables = st.staged(self.spark, mt.rollback_tables(tables, replaced), "stored-rollback")
            tables = mt.append_tables(tables, bl.stage(content, f"{folder}/_stage/new"))
            for name in STORED:
                st.write_parquet(tables[name], f"{folder}/{name}")
        self.spark.createDataFrame([(version,)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return True

    def _copies(self):
        """Where the keyed copies of the newest version are, and the number of buckets of each."""
        version = self._latest()
        found = self._rows("_copies", COPIES).where(F.col("version") == version).first()
        if found is None:
            # Two first batches at a time write a folder each, and either serves.
            folder, tables = f"{self.path}/version={version}/_keyed/{uuid.uuid4().hex}", self._tables(version)
            buckets = {name: self._write_keyed(tables[name], name, folder) for name in KEYED}
            found = self.spark.createDataFrame([(version, folder, buckets)], COPIES)
            found.coalesce(1).write.mode("append").parquet(f"{self.path}/_copies")
            found = found.first()
        return found

    def _write_keyed(self, table: DataFrame, name: str, folder: str) -> int:
        """Write the narrow copy of a table in buckets of its key; returns their number."""
        key = KEYED[name]
        table = table.drop("raw", "coinbase").where(F.col(key).isNotNull())
        if name == "history":
            table = table.select("block_height", "txid")
        buckets = max(1, table.count() // BUCKET_ROWS)
        hashes = [c for c in table.columns if c in st.HASHES]
        table = table.withColumn("bucket", _bucket(F.col(key), buckets)).withColumns({c: pack_hash(F.col(c)) for c in hashes})
        table = table.repartition(buckets, "bucket")
        if name == "history":
            table = table.groupBy("bucket", "block_height", "txid").agg(F.count("*").alias("history_rows"))
        table = table.sortWithinPartitions("bucket", key).withColumns({c: unpack_hash(F.col(c)) for c in hashes})
        table.write.option("compression", "zstd").partitionBy("bucket").parquet(f"{folder}/{name}")
        return buckets

    def _keyed(self, copies, name: str, wanted: DataFrame) -> DataFrame:
        """The rows of a table whose buckets hold a key of ``wanted`` (key)."""
        # At most one number per bucket.
        hit = [row[0] for row in wanted.select(_bucket(F.col("key"), copies["buckets"][name])).distinct().collect()]
        return self.spark.read.parquet(f"{copies['folder']}/{name}").where(F.col("bucket").isin(hit)).drop("bucket")

    def found(self, keys: DataFrame) -> dict[str, DataFrame]:
        """The rows that each kind of request finds, with its key_id."""
        hashes = keys.where(F.col("kind").isin("txid", "outpoint")).select(normalise_hash_key(F.col("key")).alias("key"), "kind")
        hashes = hashes.where("key IS NOT NULL")
        txids, outpoints = hashes.where("kind = 'txid'"), hashes.where("kind = 'outpoint'")
        addresses = keys.where("kind = 'address' AND key IS NOT NULL").select(trim_space(F.col("key")).alias("key"))
        copies = self._copies()
        return {
            "block": rd.lookup_block(self.tables()["blocks"], keys),
            "txid": rd.lookup_transaction(self._keyed(copies, "transactions", txids), self._keyed(copies, "history", txids), keys),
            "outpoint": rd.lookup_outpoint(self._keyed(copies, "spends", outpoints), keys),
            "address": rd.lookup_address_stats(self._keyed(copies, "stats", addresses), keys),
        }

    def answer(self, keys: DataFrame) -> DataFrame:
        """(key_id, kind, outcome, matches) per request: 'found' with the number of rows, 'unknown' or 'invalid'."""
        key, kind = trim_space(F.col("key")), F.col("kind")
        is_key = (
            F.when(kind == "height", key.rlike(r"\A[0-9]+\z"))
            .when(kind == "address", F.lit(True))
            .when(kind == "outpoint", normalise_hash_key(F.col("key")).isNotNull() & F.col("vout").isNotNull())
            .otherwise(normalise_hash_key(F.col("key")).isNotNull())
        )
        valid = F.coalesce(kind.isin(*KINDS) & key.isNotNull() & is_key, F.lit(False))
        hits = None
        for rows in self.found(keys).values():
            ids = rows.select("key_id")
            hits = ids if hits is None else hits.unionByName(ids)
        counts = hits.groupBy("key_id").agg(F.count("*").alias("matches"))
        outcome = F.when(~valid, "invalid").when(F.col("matches").isNull(), "unknown").otherwise("found")
        matches = F.when(valid, F.coalesce("matches", F.lit(0))).otherwise(0).cast("bigint")
        return keys.join(counts, "key_id", "left").select("key_id", "kind", outcome.alias("outcome"), matches.alias("matches"))
