"""Mixing sources to target weights, with a cap on how often a source repeats.

A source's target is its share of the words to take. A source may be read at
most ``max_epochs`` times; what it would take beyond that is shared out among the
others by weight, as water fills vessels up to their brims. The level is found
in one pass over the sources ordered by the level at which each one fills up.

A source is then read a whole number of times, and once more up to its target:
documents in a seeded order, the last one only in part. So every source takes
its target to the word, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxo_spark.llm.shared import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
# The seeded order of a source is cut into 2**BUCKET_BITS stretches; only the one
# in which the last epoch ends is put in order.
BUCKET_BITS = 12
CYCLE = (5, 2, 1)


def word_count(text: Column | str = "text") -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = CYCLE) -> DataFrame:
    """(source, weight): the weights in turn, by code point of the source's name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(x)) for x in weights))
    return sources.select("source", F.get(cycle, place % len(weights)).alias("weight"))


def targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight); the targets add up to all words."""
    order = Window.orderBy(F.col("brim"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(everything) - (F.sum("cap").over(order) - F.col("cap"))
    weight_left = F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight"))
    filled = (
        sources.withColumn("cap", cap)
        .withColumn("brim", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("full", F.col("brim") <= F.col("level"))
    )
    # The first source that does not fill up sets the level of all after it.
    level = F.min(F.when(~F.col("full"), F.struct("brim", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * level))
    return filled.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others) as struct ``doc``, with size, source_size, target, taken.

    ``size`` is the number of words and ``taken`` how many of them the mix takes,
    repeats counted. ``weights`` (source, weight) has a positive weight for every
    source; by default they cycle. A null source is a source of its own. A null or
    wordless text has size 0 and is not taken.
    """
    ticket = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("doc"),
        F.col("source"),
        word_count().alias("size"),
        ticket.alias("ticket"),
        F.shiftrightunsigned(ticket, 64 - BUCKET_BITS).alias("bucket"),
    )
    stretches = stage(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-stretches")
    sources = stretches.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = cycled_weights(sources) if weights is None else weights
    weighted = sources.join(
        weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))
    ).drop("named")
    want = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size"))).otherwise(0)
    plan = (
        targets(weighted, max_epochs)
        .withColumn("epochs", epochs)
        .withColumn("rest", want - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "named")
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    last = (
        stretches.withColumn("before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("named")))
        .where("before <= rest")
        .groupBy("named", "source_size", "target", "epochs", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("last"))
    )
    last = stage(last.select("*", "last.*").drop("last").withColumnRenamed("bucket", "last"), "mix-plan")
    told = rows.join(last, F.col("source").eqNullSafe(F.col("named")))
    whole = told.where("bucket != last").withColumn("extra", F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("ticket", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = told.where("bucket = last").withColumn("extra", F.greatest(F.lit(0), F.least("size", room)))
    taken = (F.col("epochs") * F.col("size") + F.col("extra")).cast("long")
    return whole.unionByName(cut).select("doc", "size", "source_size", "target", taken.alias("taken"))


def repeated_documents(mix: DataFrame) -> DataFrame:
    """The mix written out: each document once for every time it is read, always whole.

    A last reading that takes only a part counts if it takes at least half of the
    document, so a source misses its target by half a document at most.
    """
    times = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size")))
    copies = mix.where("taken > 0").select("doc", times.alias("times")).where("times > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
