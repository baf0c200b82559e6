"""A training corpus from raw documents, in stages that are each written before the next one reads.

    run(spark, folder)   # folder holds documents, labels and benchmark as Parquet tables

1. Documents whose quality score is low go.
2. One document of each group of near duplicates stays.
3. Documents that hold passages of the benchmark go.
4. Secrets are masked in the texts.
5. The sources are mixed to their target weights: documents repeat or drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utxo_spark.llm import contamination, mixing, near_duplicates, quality_votes, secrets
from utxo_spark.llm.queries import QUALITY_LEAST
from utxo_spark.llm.shared import stage


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled ones vote good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_votes.with_quality(docs, labels, QUALITY_LEAST)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.redacted(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix reads them."""
    return mixing.repeated_documents(mixing.mixed(docs))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", untested),
    ("secret scans", masked),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of ``folder`` to the training corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
