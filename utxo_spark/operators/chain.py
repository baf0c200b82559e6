"""Heights, gaps, tips and the plan of what to load next.

Gaps are found by anti-joining a distributed ``spark.range`` of heights with
the stored heights, never by a window over the whole chain. The few scalars
that bound a range (best height, tip) are read with one small aggregation;
they become literals, so later filters push down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.config import DEFAULT_CHAIN, DEFAULT_COIN, SCHEMA_VERSION, STABLE_DEPTH


def best_height(blocks: DataFrame) -> int | None:
    """Greatest stored height, or None for an empty table."""
    return blocks.agg(F.max("height")).first()[0]


def best_block(blocks: DataFrame) -> DataFrame:
    """The highest stored block as (height, hash); no row for an empty table."""
    return (
        blocks.select(F.col("height").cast("bigint").alias("height"), "hash")
        .orderBy(F.col("height").desc())
        .limit(1)
    )


def missing_heights(spark: SparkSession, blocks: DataFrame, start: int = 0) -> DataFrame:
    """Heights start..best with no stored block; none above best, none for an empty table."""
    best = best_height(blocks)
    if best is None or best < start:
        return spark.createDataFrame([], "height bigint")
    stored = blocks.select(F.col("height").cast("bigint").alias("height"))
    return spark.range(start, best + 1).withColumnRenamed("id", "height").join(stored, "height", "left_anti")


def stable_blocks(blocks: DataFrame, tip: int | None, start: int = 0, depth: int = STABLE_DEPTH) -> DataFrame:
    """Blocks with start <= height <= tip - depth, deep enough to index."""
    if tip is None:
        return blocks.limit(0).select("height", "hash", "delivery_id")
    return blocks.where((F.col("height") >= start) & (F.col("height") <= tip - depth)).select(
        F.col("height").cast("bigint"), "hash", "delivery_id"
    )


def sync_plan(
    spark: SparkSession,
    blocks: DataFrame,
    tip: int | None,
    start: int = 0,
    depth: int = STABLE_DEPTH,
    initial: bool = True,
) -> DataFrame:
    """Heights still to load: gaps (initial sync only) plus the new range up to tip - depth.

    Gap heights are not capped by the tip; the new range starts at
    max(start, best + 1), with best + 1 taken as 0 for an empty index.
    """
    best = best_height(blocks)
    parts = []
    if initial:
        parts.append(missing_heights(spark, blocks, start).withColumn("reason", F.lit("gap")))
    first_new = max(start, 0 if best is None else best + 1)
    if tip is not None and tip >= depth and tip - depth >= first_new:
        parts.append(
            spark.range(first_new, tip - depth + 1).select(F.col("id").alias("height"), F.lit("new").alias("reason"))
        )
    if not parts:
        return spark.createDataFrame([], "height bigint, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_tip(readings: DataFrame, depth: int = STABLE_DEPTH) -> DataFrame:
    """Latest reading per node (read_at, then reading_id) and its stable height."""
    last = F.max(F.struct("read_at", "reading_id", "tip_height", "tip_hash")).alias("r")
    return readings.groupBy("node").agg(last).select(
        "node",
        F.col("r.read_at").alias("read_at"),
        F.col("r.tip_height").alias("tip_height"),
        F.col("r.tip_hash").alias("tip_hash"),
        F.when(F.col("r.tip_height") >= depth, F.col("r.tip_height") - depth).alias("stable_height"),
    )


def index_identity_check(
    targets: DataFrame,
    coin: str = DEFAULT_COIN,
    chain: str = DEFAULT_CHAIN,
    version: int = SCHEMA_VERSION,
    start_height: int = 0,
) -> DataFrame:
    """Accept or refuse each existing index target by its recorded identity.

    A target never initialised (stage NULL) is accepted as 'new'. Otherwise
    the first of coin, chain, version and start_height that differs (exact
    text comparison) is the refusal reason.
    """
    reason = (
        F.when(F.col("stage").isNull(), F.lit("new"))
        .when(~F.col("coin").eqNullSafe(F.lit(coin)), F.lit("coin"))
        .when(~F.col("chain").eqNullSafe(F.lit(chain)), F.lit("chain"))
        .when(~F.col("version").eqNullSafe(F.lit(version)), F.lit("version"))
        .when(~F.col("start_height").eqNullSafe(F.lit(start_height)), F.lit("start_height"))
        .otherwise(F.lit("ok"))
    )
    return targets.select("target", reason.alias("reason")).select(
        "target", F.col("reason").isin("new", "ok").alias("accepted"), "reason"
    )


def pending_blocks(canonical: DataFrame, indexed: DataFrame) -> DataFrame:
    """Canonical blocks whose hash is not yet indexed; empty once they are."""
    return canonical.join(indexed.select("hash"), "hash", "left_anti").select(
        F.col("height").cast("bigint"), "hash"
    )
