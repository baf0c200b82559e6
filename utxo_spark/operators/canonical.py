"""Choice of the one block per height that the index holds.

The choice runs on narrow identity columns (height, hash, prev_hash and the
delivery facts), and the chosen deliveries are then picked out where they lie, so
the large documents are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.sources.block_docs import decode_typed


def latest_per_hash(headers: DataFrame) -> DataFrame:
    """One row per block hash: the latest landed_at, then the greatest delivery_id."""
    best = F.max(F.struct("landed_at", "delivery_id", "height", "prev_hash")).alias("b")
    return headers.groupBy("hash").agg(best).select(
        F.col("b.height").alias("height"),
        "hash",
        F.col("b.prev_hash").alias("prev_hash"),
        F.col("b.delivery_id").alias("delivery_id"),
        F.col("b.landed_at").alias("landed_at"),
    )


def canonical_blocks(headers: DataFrame) -> DataFrame:
    """The block kept at each height.

    Among the hashes at one height, a block that some block one height up
    names as its parent wins; ties and the no-parent case fall back to the
    latest landed_at, then the greatest delivery_id. That is one ``max`` over
    (named_as_parent, landed_at, delivery_id) per height.
    """
    blocks = latest_per_hash(headers)
    named = (
        blocks.where(F.col("prev_hash").isNotNull())
        .select(F.col("prev_hash").alias("hash"), (F.col("height") - 1).alias("height"))
        .distinct()
        .withColumn("named", F.lit(True))
    )
    flagged = blocks.join(named, ["hash", "height"], "left").withColumn(
        "named", F.coalesce("named", F.lit(False))
    )
    pick = F.max(F.struct("named", "landed_at", "delivery_id", "hash")).alias("p")
    return flagged.groupBy("height").agg(pick).select(
        "height",
        F.col("p.hash").alias("hash"),
        F.col("p.delivery_id").alias("delivery_id"),
        F.col("p.landed_at").alias("landed_at"),
    )


def fork_blocks(headers: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every (height, hash) at heights where more than one distinct block arrived."""
    per_hash = headers.groupBy("height", "hash").agg(
        F.countDistinct("delivery_id").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max(F.struct("landed_at", "delivery_id", "prev_hash"))["prev_hash"].alias("prev_hash"),
    )
    contested = per_hash.groupBy("height").agg(F.count("*").alias("n")).where("n > 1").select("height")
    kept = canonical.select("height", "hash", F.lit(True).alias("canonical"))
    return (
        per_hash.join(contested, "height", "left_semi")
        .join(kept, ["height", "hash"], "left")
        .select(
            "height",
            "hash",
            "prev_hash",
            "deliveries",
            "first_landed_at",
            F.coalesce("canonical", F.lit(False)).alias("canonical"),
        )
    )


def canonical_content(docs: DataFrame, canonical: DataFrame) -> DataFrame:
    """Decoded content of the chosen deliveries, one row per canonical block.

    The chosen ids are one number per height (some 16 MB for a million blocks),
    so they go to the documents instead of the documents to them. Only documents
    that landed in several copies are shuffled, to keep one of each.
    """
    ids = F.broadcast(canonical.select("delivery_id"))
    landed = docs.select("delivery_id").join(ids, "delivery_id", "left_semi").groupBy("delivery_id").count()
    copied = F.broadcast(landed.where("count > 1").select("delivery_id"))
    single = docs.join(ids, "delivery_id", "left_semi").join(copied, "delivery_id", "left_anti")
    merged = docs.join(copied, "delivery_id", "left_semi").dropDuplicates(["delivery_id"])
    return decode_typed(single.unionByName(merged))
