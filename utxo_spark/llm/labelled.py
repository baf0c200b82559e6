"""Bounded training samples of labelled documents.

A fifth of all documents is held out: those whose id, written as text, has a
CRC-32 that 5 divides. Nothing is ever learned from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
# Parts in which the documents of one label are ranked before the best of all parts are.
PARTS = 256


def held_out(doc_id: Column | str = "doc_id") -> Column:
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` documents that are not held out.

    Every label value gets an equal share as far as it has documents; within a
    value, the documents with the lowest hash of their id are taken, so the
    sample is the same in every run. Rows without an id or a label are not used.
    """
    ranked = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    order = F.xxhash64("doc_id"), F.col("doc_id")

    def lowest(found: DataFrame, *group: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= rows)

    # Most documents may have one label. Its last ranking gets at most ``rows`` of each part.
    parts = ranked.where(~held_out()).withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
    chosen = (
        lowest(lowest(parts, "label", "part"), "label")
        .orderBy("rank", *order)
        .limit(rows)
        .select("doc_id", "label")
    )
    # At most ``rows`` ids and labels are broadcast.
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(rows)
