"""Jobs read tables stored as one file or as a folder, and write what they report."""

import os

import pytest

from utxo_spark import jobs
from utxo_spark.functions.columns import is_even_hex, is_hash
from utxo_spark.sources import store
from utxo_spark.streaming import ingest as ig


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_read_a_folder_of_part_files(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/block_docs.parquet").repartition(3).write.parquet(f"{scratch_dir}/block_docs.parquet")
    expected = _rows(jobs.quarantine_block_docs(spark, source))
    assert expected
    assert _rows(jobs.stream_quarantine(spark, source)) == expected
    assert _rows(jobs.stream_quarantine(spark, scratch_dir)) == expected


def test_a_stream_without_files_is_an_error(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/block_docs.parquet")
    with pytest.raises(FileNotFoundError):
        ig.doc_stream(spark, scratch_dir)


def test_a_final_newline_is_not_part_of_a_hash(spark):
    df = spark.createDataFrame([("a" * 64, "ab"), ("a" * 64 + "\n", "ab\n")], "h string, x string")
    assert [tuple(r) for r in df.select(is_hash(df.h), is_even_hex(df.x)).collect()] == [(True, True), (False, False)]


def test_an_unreadable_identity_is_not_taken_for_a_new_index(spark, scratch_dir):
    assert store.read_identity(spark, scratch_dir) is None
    os.makedirs(f"{scratch_dir}/_identity")
    with open(f"{scratch_dir}/_identity/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.read_identity(spark, scratch_dir)
