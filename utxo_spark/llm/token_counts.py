"""Token counts with a cache of digests.

A text's count depends only on its content and the tokenizer. Both are digested;
a text whose digest is in the cache takes the stored count, and only the
different texts that miss are encoded. Their counts are appended to the cache,
so the next run over a grown corpus encodes what is new.

Content is normalised before it is digested as far as that leaves the count
unchanged: the tokenizer drops white space, so runs of it become one space.

A missing text is encoded word by word, and a word's count is remembered: white
space always ends a token, so the counts of the words add up to the text's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from utxo_spark.llm.shared import stage

# Different words whose counts a worker process remembers, from one task to the next.
REMEMBERED = 1_000_000
SCHEMA = "tokenizer string, digest binary, n_tokens long"


@lru_cache(1)
def _worker(definition: bytes) -> tuple[Tokenizer, dict[bytes, int]]:
    """The tokenizer and the counts of the words that this process has met."""
    encoder = Tokenizer.from_buffer(definition)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder, {}


def content_digest(text: Column) -> Column:
    """A 256-bit digest of a text without differences in white space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(F.trim(spaced), 256))


def _encoded(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    """(digest, n_tokens) of each text."""
    definition = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _worker(definition.value)
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                new = [word for word in set(words) if word not in known]
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(set(words))
                tokens = encoder.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
                known.update(zip(new, map(len, tokens), strict=True))
                counts.append(sum(map(known.__getitem__, words)))
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def read_tokenizer(path: str) -> bytes:
    """The tokenizer's definition, read by the driver: tasks get it from there."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: bytes, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs`` (doc_id, text).

    ``tokenizer`` is the definition of a tokenizer that drops white space, and
    ``cache`` the folder of the cache, which may not exist yet. A null text counts
    as an empty one.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()
    digested = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", content_digest(F.col("text"))
    )
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    rows = stage(digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "token-rows")
    missing = digested.select("digest", "text").join(stored.select("digest"), "digest", "left_anti")
    fresh = _encoded(missing.dropDuplicates(["digest"]), tokenizer)
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    # Two runs at once may store one text twice, with the same count.
    counts = spark.read.schema(SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
