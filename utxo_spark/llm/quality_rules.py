"""Quality rules as a short-circuit cascade.

Every document gets its counts (words, symbols, repeated lines and phrases) and
the verdict of the rules. A document is rejected by the first rule it breaks, so
the order of the rules changes the work and never the verdict. The order is
measured: each rule runs alone on a bounded sample, and the rules that reject
most for their cost come first.

All of it runs in Spark's own expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.llm.mixing import WORD
from utxo_spark.llm.shared import let, stage

SAMPLE_ROWS = 2000
PHRASE = 3


def _repeated_words(words: Column) -> Column:
    """Words that lie in a phrase of three words found twice or more in the text, the first time included."""

    def covered(phrases: Column) -> Column:
        # Phrases in the order of their hashes: a repeated one stands next to its like.
        def repeated(ordered: Column) -> Column:
            def one(x: Column, i: Column) -> Column:
                before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
                return F.coalesce(x["hash"] == before["hash"], F.lit(False)) | F.coalesce(
                    x["hash"] == after["hash"], F.lit(False)
                )

            return F.sort_array(F.transform(F.filter(ordered, one), lambda x: x["at"]))

        def add(state: Column, at: Column) -> Column:
            return F.struct(
                (state["words"] + F.least(F.lit(PHRASE), at + PHRASE - state["end"])).alias("words"),
                (at + PHRASE).alias("end"),
            )

        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        places = F.transform(phrases, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))
        total = F.aggregate(let(F.sort_array(places), repeated), start, add, lambda state: state["words"])
        return F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), total).otherwise(0)

    phrases = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) >= PHRASE, let(phrases, covered)).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules build on."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts)


def rules() -> dict[str, Column]:
    """What each rule rejects, given the text and its counts."""
    n_words = F.col("n_words")
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]", ""))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]", ""))
    return {
        "symbols": F.col("n_symbols") > 0.3 * n_words,
        "word_length": (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 20 * n_words),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.regexp_count("text", F.lit("\n")) + 1,
        "capitals": 2 * capitals > letters,
        "few_letters": 2 * letters < F.col("word_chars"),
    }


def sampled(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``sample_rows`` ids, the same in every run.

    The ids are chosen by themselves, so no text but theirs is moved. Rows without
    an id are in no sample, and rows that share an id come together.
    """
    ids = texts.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return texts.join(F.broadcast(chosen), "doc_id", "left_semi")


def cascade_order(counted: DataFrame) -> list[str]:
    """The rules by rejected documents per second on a sample, best first."""
    sample = stage(counted, "rule-sample")
    merit = {}
    for name, broken in rules().items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(broken)).first()[0]
        merit[name] = rejected / (time.perf_counter() - began)
    return sorted(merit, key=lambda name: (-merit[name], name))


def apply_quality_rules(docs: DataFrame, min_words: int = 50, repeat_percent: int = 50) -> DataFrame:
    """(doc_id, counts, base_failed, kept, broken_rule) per row of ``docs`` (doc_id, text).

    A document fails the base with fewer than ``min_words`` words or with more than
    ``repeat_percent`` percent of its words in repeated phrases. ``broken_rule``
    names one broken rule of the cascade, or is null. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("counts", text_counts(F.col("text"))).select("doc_id", "text", "counts.*")

    order = cascade_order(counted(sampled(texts)))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")
    )
    broken = F.when(base_failed, F.lit(None).cast("string"))
    known = rules()
    for name in order:
        broken = broken.when(known[name], F.lit(name))
    return (
        counted(texts)
        .select("*", base_failed.alias("base_failed"), broken.alias("broken_rule"))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"), "broken_rule",
        )
    )
