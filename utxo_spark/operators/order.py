"""Order statistics computed without sorting a whole column in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def kth_smallest(df: DataFrame, column: str, k: int, bucket_width: int = BUCKET_WIDTH):
    """The k-th smallest (1-based) non-NULL value of an integer column, exactly.

    A first pass counts values per bucket of ``bucket_width`` consecutive
    values (a small histogram); the bucket holding the k-th value is then
    read on its own and ordered. No task ever holds more than one bucket.
    """
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    hist = (
        vals.groupBy(F.floor(F.col("v") / bucket_width).alias("b"))
        .agg(F.count("*").alias("n"))
        .orderBy("b")
        .collect()
    )
    seen = 0
    for row in hist:
        if seen + row["n"] >= k:
            inside = vals.where(F.floor(F.col("v") / bucket_width) == row["b"]).orderBy("v")
            return inside.limit(k - seen).agg(F.max("v")).first()[0]
        seen += row["n"]
    return None
