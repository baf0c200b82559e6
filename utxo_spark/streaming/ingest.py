"""Resumable streaming ingestion of landed block documents.

Documents are read with a fixed schema from a landing folder as files
arrive. Each micro-batch is handled by ``foreachBatch``:

1. the batch's rows are landed as they are (``raw/batch=<id>``);
2. deliveries are classified; faulty ones not reported by an earlier batch
   go to ``quarantine/batch=<id>``, accepted ones to ``headers/batch=<id>``
   and, bucketed by height, ``docs/batch=<id>/hbucket=<b>``;
3. optionally, a HyperLogLog sketch of each block's receiving addresses
   goes to ``sketches/batch=<id>``;
4. optionally, the contiguous stable run of canonical blocks is promoted
   into a new version of the index (``index/v=<id>``), built from the
   previous version by rollback (when a stored block was replaced) and
   append, and recorded in ``versions/batch=<id>``.

Every write of batch ``id`` overwrites that batch's own folders and reads
only the folders of earlier batches, so a batch replayed after a restart
produces exactly what it produced before: nothing is lost or repeated.
State lives in tables rather than in streaming state stores, because an
output can be spent at any later height and late blocks change the past.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.config import STABLE_DEPTH
from utxo_spark.functions.columns import epoch_to_ntz
from utxo_spark.operators import canonical as can
from utxo_spark.operators import chain as ch
from utxo_spark.plans import build as bl
from utxo_spark.plans import maintain as mt
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import store as st

DOCS_SCHEMA = "delivery_id bigint, landed_at timestamp, peer string, doc string"
HEADER_SCHEMA = "delivery_id bigint, landed_at timestamp, peer string, height bigint, hash string, prev_hash string"
VERDICT_SCHEMA = (
    "delivery_id bigint, landed_at timestamp, peer string, reason string, height bigint, hash string, prev_hash string"
)
QUARANTINE_SCHEMA = "delivery_id bigint, reason string"
SKETCH_SCHEMA = "hash string, day date, sketch binary"
VERSION_SCHEMA = "top bigint, path string"

# Heights per bucket of the landed accepted documents; promotion reads only
# the buckets of the heights it promotes.
HEIGHT_BUCKET = 1024


def doc_stream(spark: SparkSession, folder: str, pattern: str = "block_docs*.parquet", max_files: int | None = None):
    """A stream of landed document rows from the tables of a folder that match the pattern.

    Each table may be one Parquet file or a folder of part files. A folder
    without any such file is an error, not an empty stream.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    if not spark.read.schema(DOCS_SCHEMA).parquet(path).inputFiles():
        raise FileNotFoundError(f"no landed documents at {path}")
    reader = spark.readStream.schema(DOCS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


@dataclass
class StreamOptions:
    sketches: bool = False
    promote: bool = False
    start: int = 0
    depth: int = STABLE_DEPTH


class StreamState:
    """Tables kept by the ingestion stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, name: str, schema: str, before: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows of a per-batch table, optionally only batches < before or <= upto."""
        try:
            df = self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, batch bigint")
        if before is not None:
            df = df.where(F.col("batch") < before)
        if upto is not None:
            df = df.where(F.col("batch") <= upto)
        return df

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{self.path}/{name}/batch={batch_id}")

    # Results -----------------------------------------------------------
    def quarantine(self) -> DataFrame:
        return self.read("quarantine", QUARANTINE_SCHEMA).select("delivery_id", "reason")

    def headers(self, upto: int | None = None) -> DataFrame:
        return self.read("headers", HEADER_SCHEMA, upto=upto).drop("batch")

    def canonical(self, upto: int | None = None) -> DataFrame:
        return can.canonical_blocks(self.headers(upto))

    def latest_version(self, before: int | None = None):
        versions = self.read("versions", VERSION_SCHEMA, before=before)
        row = versions.orderBy(F.col("batch").desc()).limit(1).first()
        return None if row is None or row["path"] is None else row

    def index(self) -> dict[str, DataFrame] | None:
        v = self.latest_version()
        return None if v is None else st.read_index(self.spark, v["path"], bl.INDEX_TABLES)


def _land_batch(state: StreamState, opts: StreamOptions, batch: DataFrame, batch_id: int) -> None:
    state.write(batch.select("delivery_id", "landed_at", "peer", "doc"), "raw", batch_id)
    raw = state.spark.read.schema(DOCS_SCHEMA).parquet(f"{state.path}/raw/batch={batch_id}")
    state.write(bd.delivery_verdicts(raw), "verdicts", batch_id)
    verdicts = state.read("verdicts", VERDICT_SCHEMA, upto=batch_id)
    mine = verdicts.where(F.col("batch") == batch_id)
    earlier = verdicts.where(F.col("batch") < batch_id).select("delivery_id")
    fresh = mine.join(earlier, "delivery_id", "left_anti")
    state.write(fresh.where(F.col("reason").isNotNull()).select("delivery_id", "reason"), "quarantine", batch_id)
    accepted = fresh.where(F.col("reason").isNull()).select(
        "delivery_id", "landed_at", "peer", "height", "hash", "prev_hash"
    )
    state.write(accepted, "headers", batch_id)
    docs = (
        raw.join(accepted.select("delivery_id", "height"), "delivery_id", "left_semi")
        .dropDuplicates(["delivery_id"])
        .join(accepted.select("delivery_id", "height"), "delivery_id")
        .withColumn("hbucket", F.floor(F.col("height") / HEIGHT_BUCKET))
        .drop("height")
    )
    state.write(docs, "docs", batch_id, partition_by="hbucket")
    if opts.sketches:
        _sketch_batch(state, batch_id)
    if opts.promote:
        _promote(state, opts, batch_id)


def _sketch_batch(state: StreamState, batch_id: int) -> None:
    """One row per newly landed block: its hash, day and a HyperLogLog sketch of
    its receiving addresses (NULL when it has none)."""
    docs = state.read("docs", f"{DOCS_SCHEMA}, hbucket bigint").where(F.col("batch") == batch_id)
    blocks = bd.decode_typed(docs.select("delivery_id", "landed_at", "peer", "doc"))
    none = F.array().cast("array<string>")
    listed = F.flatten(
        F.transform(
            "tx",
            lambda t: F.flatten(F.transform(t["vout"], lambda o: F.coalesce(o["addresses"], none))),
        )
    )
    days = blocks.select("hash", F.to_date(epoch_to_ntz(F.col("time"))).alias("day"))
    sketch = (
        blocks.select("hash", F.explode(listed).alias("address"))
        .groupBy("hash")
        .agg(F.hll_sketch_agg("address").alias("sketch"))
    )
    state.write(days.dropDuplicates(["hash"]).join(sketch, "hash", "left"), "sketches", batch_id)


def _content(state: StreamState, chosen: DataFrame, low: int, high: int) -> DataFrame:
    """Decoded content of chosen deliveries with low <= height <= high, reading only their buckets."""
    docs = state.read("docs", f"{DOCS_SCHEMA}, hbucket bigint").where(
        F.col("hbucket").between(low // HEIGHT_BUCKET, high // HEIGHT_BUCKET)
    )
    picked = chosen.where(F.col("height").between(low, high))
    return can.canonical_content(docs.select("delivery_id", "landed_at", "peer", "doc"), picked)


def promotion_top(canonical: DataFrame, tip: int | None, start: int, depth: int) -> int | None:
    """Highest height to promote: tip - depth, but never past the first gap at or above start."""
    if tip is None:
        return None
    gaps = ch.missing_heights(canonical.sparkSession, canonical, start)
    first_gap = gaps.agg(F.min("height")).first()[0]
    if first_gap is None:
        best = ch.best_height(canonical)
        first_gap = (best + 1) if best is not None else start
    return min(tip - depth, first_gap - 1)


def _promote(state: StreamState, opts: StreamOptions, batch_id: int) -> None:
    spark = state.spark
    headers = state.headers(upto=batch_id)
    canonical = st.cut_lineage(can.canonical_blocks(headers))
    tip = headers.agg(F.max("height")).first()[0]
    top = promotion_top(canonical, tip, opts.start, opts.depth)
    prev = state.latest_version(before=batch_id)
    path = f"{state.path}/index/v={batch_id}"
    if top is None or top < opts.start:
        row = (prev["top"], prev["path"]) if prev is not None else (None, None)
    elif prev is None:
        bl.write_ledger(spark, _content(state, canonical, opts.start, top), path)
        row = (top, path)
    else:
        tables = st.read_index(spark, prev["path"], bl.INDEX_TABLES)
        stored = tables["blocks"].select(F.col("height").cast("bigint").alias("height"), F.col("hash").alias("old"))
        changed = (
            stored.join(canonical.select("height", "hash"), "height")
            .where(F.col("old") != F.col("hash"))
            .agg(F.min("height"))
            .first()[0]
        )
        low = prev["top"] + 1
        if changed is not None:
            tables = mt.rollback_tables(tables, changed)
            low = changed
        if low > top and changed is None:
            row = (prev["top"], prev["path"])
        else:
            tables = mt.append_tables(tables, _content(state, canonical, low, top))
            bl.write_tables(spark, tables, path)
            row = (top, path)
    state.write(spark.createDataFrame([row], VERSION_SCHEMA), "versions", batch_id)


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    state_path: str,
    opts: StreamOptions,
    checkpoint: str | None = None,
    then: Callable[[StreamState, int], None] | None = None,
) -> StreamState:
    """Run the ingestion stream until it has caught up with the files present, then stop.

    The checkpoint folder records which files each batch took, so a rerun
    with the same folders resumes where the last one stopped. ``then`` is called
    after each batch has landed and may write tables of its own for it.
    """
    state = StreamState(spark, state_path)

    def take(batch: DataFrame, batch_id: int) -> None:
        _land_batch(state, opts, batch, batch_id)
        if then is not None:
            then(state, batch_id)

    query = (
        source.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint or f"{state_path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def missing_heights(state: StreamState, start: int = 0) -> DataFrame:
    """Heights below the best landed canonical block that no canonical block holds yet."""
    return ch.missing_heights(state.spark, state.canonical(), start)


def daily_receiving_addresses(state: StreamState) -> DataFrame:
    """Estimated distinct receiving addresses per day over the canonical blocks.

    Each landed block carries its own sketch, so a stale block that loses
    its height simply drops out of the union, and a late block adds its
    sketch to its own day.
    """
    sketches = state.read("sketches", SKETCH_SCHEMA).drop("batch")
    kept = sketches.join(state.canonical().select("hash"), "hash", "left_semi")
    per_day = kept.groupBy("day").agg(F.hll_union_agg("sketch", True).alias("u"))
    estimate = F.when(F.col("u").isNull(), F.lit(0.0)).otherwise(F.hll_sketch_estimate("u").cast("double"))
    return per_day.select("day", estimate.alias("receiving_addresses"))
