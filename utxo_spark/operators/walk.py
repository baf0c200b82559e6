"""Walk parent links back from the best block, by pointer doubling.

A walk of d steps done one join per step would need d Spark jobs. Instead,
each block's ancestor 2^k steps up is computed for k = 0, 1, 2, ... (one
self-join per level, so about log2(n) levels), and the path from the start is
then unfolded by halving: a segment of 2^(k+1) blocks from x becomes the
segment of 2^k from x and the segment of 2^k from x's 2^k-th ancestor. Every
level is checkpointed, so lineage stays short however long the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.sources.store import cut_lineage


def main_chain_walk(blocks: DataFrame) -> DataFrame:
    """Blocks visited walking prev_hash links from the highest block.

    blocks: one row per hash with height, hash, prev_hash, landed_at and
    delivery_id. The start is the greatest height, ties by latest landed_at,
    then greatest delivery_id. Returns (depth, height, hash), depth 0 at the
    start; the walk stops at the first block whose parent is not stored.
    """
    b = cut_lineage(blocks.select("hash", "height", "prev_hash", "landed_at", "delivery_id"))
    start = (
        b.orderBy(F.col("height").desc(), F.col("landed_at").desc(), F.col("delivery_id").desc())
        .limit(1)
        .select(F.col("hash").alias("node"), F.lit(0).cast("bigint").alias("depth"))
    )
    parents = b.select("hash").withColumnRenamed("hash", "anc")
    jump = cut_lineage(
        b.where(F.col("prev_hash").isNotNull())
        .select("hash", F.col("prev_hash").alias("anc"))
        .join(parents, "anc", "left_semi")
    )
    n = b.count()
    levels = [jump]
    while (1 << len(levels)) <= n and levels[-1].limit(1).count() > 0:
        prev = levels[-1]
        nxt = prev.alias("a").join(prev.alias("c"), F.col("a.anc") == F.col("c.hash")).select(
            F.col("a.hash").alias("hash"), F.col("c.anc").alias("anc")
        )
        levels.append(cut_lineage(nxt))
    path = cut_lineage(start)
    for k in range(len(levels) - 1, -1, -1):
        step = levels[k]
        moved = path.join(step, path["node"] == step["hash"]).select(
            F.col("anc").alias("node"), (F.col("depth") + (1 << k)).alias("depth")
        )
        path = cut_lineage(path.unionByName(moved))
    return path.join(b.select(F.col("hash").alias("node"), "height"), "node").select(
        "depth", F.col("height").cast("bigint").alias("height"), F.col("node").alias("hash")
    )
