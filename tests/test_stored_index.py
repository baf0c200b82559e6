"""A stored index that is reopened and extended answers like one built at once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from utxo_spark import jobs
from utxo_spark.plans.stored import StoredIndex
from utxo_spark.sources import store as st


def test_new_documents_are_told_from_seen_ones_without_a_shuffle(spark, data_dir, scratch_dir):
    docs = jobs.landed_docs(spark, os.path.join(data_dir, "sf0.001"))
    index = StoredIndex.create(spark, scratch_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in index.unseen(docs, 0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keyed_copies_are_written_once_and_only_for_a_version_that_is_asked(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    index = StoredIndex.create(spark, scratch_dir)
    index.add(jobs.landed_docs(spark, root))
    assert not os.path.exists(f"{scratch_dir}/version=0/_keyed")
    keys = jobs.lookup_keys(spark, root)
    first = Counter(index.answer(keys).collect())
    assert Counter(StoredIndex.open(spark, scratch_dir).answer(keys).collect()) == first
    assert len(os.listdir(f"{scratch_dir}/version=0/_keyed")) == 1


def test_another_index_is_refused(spark, scratch_dir):
    with pytest.raises(st.IdentityMismatch):
        StoredIndex.open(spark, scratch_dir)
    StoredIndex.create(spark, scratch_dir, chain="test", start_height=5)
    StoredIndex.open(spark, scratch_dir, chain="test", start_height=5)
    for other in ({"chain": "main", "start_height": 5}, {"chain": "test"}, {"coin": "other", "chain": "test", "start_height": 5}):
        with pytest.raises(st.IdentityMismatch):
            StoredIndex.open(spark, scratch_dir, **other)
    with pytest.raises(st.IdentityMismatch):
        StoredIndex.create(spark, scratch_dir)
