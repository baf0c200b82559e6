"""What is shuffled: packed hashes, and no documents but those that landed in copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from utxo_spark.functions.columns import pack_hash, unpack_hash
from utxo_spark.operators import canonical as can


def test_packed_hashes_take_half_the_bytes_and_come_back(spark):
    texts = ["0a" * 32, "ff" * 32, "0A" * 32, "t1", "", "x" * 32, "0a" * 32 + "\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("packed", pack_hash(F.col("text")))
    got = rows.select("text", unpack_hash(F.col("packed")).alias("back"), F.length("packed").alias("size")).collect()
    assert [r.back for r in got] == texts
    assert [r.size for r in got if r.text in texts[:2]] == [32, 32]
    assert rows.select("packed").distinct().count() == len(texts)


def test_chosen_documents_are_picked_without_a_shuffle(spark):
    at = datetime(2024, 1, 1)
    # Made up for the test: blocks without transactions, the second landed twice.
    docs = [(n, at, "p", f'{{"hash":"h{n}","height":{n},"size":1,"time":1,"tx":[]}}') for n in (1, 2, 2, 3)]
    docs = spark.createDataFrame(docs, "delivery_id bigint, landed_at timestamp, peer string, doc string")
    chosen = spark.createDataFrame([(1,), (2,)], "delivery_id bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        content = can.canonical_content(docs, chosen)
        assert "SortMergeJoin" not in content._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.height for r in content.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
