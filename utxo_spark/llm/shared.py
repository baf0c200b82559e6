"""Tables and sketches that several steps of one job read."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.sources.store import shared_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder that all executors share and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    the steps before are run once. The folder lies in ``spark.checkpoint.dir``
    and is left to that folder's own clean-up, as the returned table reads it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def row_key() -> Column:
    """A key of rows (doc_id, text), equal for equal rows only. Keys are in order of doc_id, those without one last."""
    digest = F.unhex(F.md5("text")).alias("digest")
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), digest)


def keyed(docs: DataFrame) -> DataFrame:
    """(key, doc): each row of ``docs`` whole, so that no name of its columns meets one of a join, with its row_key."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("doc"))


def merge_all(parts: DataFrame, merge: Callable[[bytes, bytes], bytes], fan_in: int = 16) -> bytes | None:
    """Merge the one binary value that each partition holds, in a tree, so that
    neither a task nor the driver meets more than about ``fan_in`` of them."""
    values = parts.rdd.map(lambda row: bytes(row[0]))
    depth = max(2, math.ceil(math.log(max(2, values.getNumPartitions()), fan_in)))

    def either(a: bytes | None, b: bytes | None) -> bytes | None:
        return merge(a, b) if a and b else a or b

    return values.treeAggregate(None, either, either, depth)
