"""The corpus operators applied to whole tables, in the columns that reports and audits read.

Each function takes (spark, folder), where the folder holds ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.llm import (
    alignment,
    contamination,
    language,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    quality_rules,
    quality_votes,
    repeated_passages,
    secrets,
    token_counts,
    toxicity,
)
from utxo_spark.llm.labelled import held_out
from utxo_spark.sources.store import shared_folder

QUALITY_LEAST = 0.3
TOXIC_LEAST = 0.5
TOKEN_LIMIT = 2048
TOKENIZER = "word_bpe_49k.json"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a test item, with the place of the passage."""
    return contamination.contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules per document."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs, docs.select("doc_id", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; 1 is predicted from a score of 0.3."""
    scores = quality_votes.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    predicted = (F.col("score") >= QUALITY_LEAST).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each certain kind, a digest of these, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in ("assign", "access", "hex")]
    digest = F.sha2(secrets.listed(F.col("certain")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    mix = mixing.mixed(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    kept = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; 1 is predicted from a score of 0.5."""
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    predicted = (F.col("score") >= TOXIC_LEAST).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, encoded into a cache of this run's own.

    To keep counts between runs, call ``token_counts.count_tokens`` with a lasting cache.
    """
    tokenizer = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer, shared_folder(spark, "token-cache"))
    return counts.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still proves to be part of it.

    To show that changes are found, a fifth of the documents is checked with lower-cased text.
    """
    small = F.translate("text", manifest.CAPITALS, manifest.CAPITALS.lower())
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.row_digest(text=small))
    docs = _table(spark, folder, "documents")
    return manifest.verified(docs.select("source", "doc_id", manifest.row_digest().alias("digest"), found.alias("changed")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a digest of the groups."""
    definitions = []
    for name in ALIGNED:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            definitions.append(file.read())
    found = alignment.aligned(_table(spark, folder, "documents"), *definitions)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("*", digest.alias("groups_sha256")).drop("groups")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document: where they are named, and what the names and notices say."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    named = F.transform("names", lambda x: x["label"])
    places = F.transform("names", lambda x: x["place"].cast("long"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, F.transform("notices", lambda x: x["label"]))).alias("labels"),
        "score",
    )
