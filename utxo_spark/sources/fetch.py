"""Fetching blocks from a node for a table of heights.

The heights are spread over tasks; each task asks the node for the hash at
each of its heights, then for that block, through a caller-supplied
transport, and emits the replies as rows in the shape of the recorded
``node_replies`` table, one by one, so a task holds one block at a time.
Triage and decoding then run as ordinary Spark jobs.
The number of partitions bounds the requests in flight.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = (
    "reply_id bigint, height bigint, call string, request_id bigint, asked_hash string, "
    "http_status int, body string, received_at timestamp"
)
REPLY_COLUMNS = ["reply_id", "height", "call", "request_id", "asked_hash", "http_status", "body", "received_at"]


class Transport:
    """What a fetch needs from a node. Implementations must be picklable.

    ``call(method, params, request_id)`` returns (http_status, body) of a
    JSON-RPC request; ``rest_block(hash)`` returns (http_status, body) of a
    REST block request.
    """

    rest = False

    def call(self, method: str, params: list, request_id: int) -> tuple[int, str]:
        raise NotImplementedError

    def rest_block(self, block_hash: str) -> tuple[int, str]:
        raise NotImplementedError


def _hash_of(body: str) -> str | None:
    import json

    try:
        reply = json.loads(body)
    except ValueError:
        return None
    result = reply.get("result") if isinstance(reply, dict) else None
    return result if isinstance(result, str) else None


def fetch_blocks(heights: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Replies of a node for every height: a hash request, then the block request.

    Every action on the result asks the node again; write it first if several read it.
    """
    spark = heights.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    spread = heights.select(F.col("height").cast("bigint")).repartition(n)

    def replies(height: int) -> Iterator[tuple]:
        base = height * 2
        status, body = transport.call("getblockhash", [height], base + 1)
        yield base, height, "getblockhash", base + 1, None, status, body, datetime.now(timezone.utc)
        block_hash = _hash_of(body)
        if block_hash is None:
            return
        if transport.rest:
            status, body = transport.rest_block(block_hash)
            yield base + 1, height, "rest_block", None, block_hash, status, body, datetime.now(timezone.utc)
        else:
            status, body = transport.call("getblock", [block_hash, 2], base + 2)
            yield base + 1, height, "getblock", base + 2, block_hash, status, body, datetime.now(timezone.utc)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for height in pdf["height"].tolist():
                for reply in replies(int(height)):
                    yield pd.DataFrame([reply], columns=REPLY_COLUMNS)

    return spread.mapInPandas(run, REPLY_SCHEMA)
