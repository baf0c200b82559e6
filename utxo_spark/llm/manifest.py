"""A Merkle manifest of a dataset: one root digest that proves every row.

Each row is a leaf. The leaves of a source, in order of their id, are hashed in
runs of 16, these digests again in runs of 16, and so on to one digest of the
source; the digests of the sources, in order of their names, lead to the root in
the same way. A parent's digest is SHA-256 over its children's hex digests.

A parent also keeps the state of the hash before each of its children. To see
what a changed row does to the root, the parent's state before that row is taken
up again with the new digest and the children right of it; those left of it are
not read. The same happens at each level up to the root.

No task holds more than a batch of families of 16, however many rows a source
has, and the driver sees two numbers and the root.

Rows without an id come first in their source, and rows with one id are in the
order of their digests. Equal rows are leaves of their own. A null source is a
source, the first. An empty dataset has no root, and no row asks for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxo_spark.llm import sha256
from utxo_spark.llm.shared import stage
from utxo_spark.llm.words import encoded

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_STEP = "struct<state:binary,left:string,right:string,digests:int>"
_FAMILY = "tree string, at long, size long, children string"


def row_digest(**changed: Column) -> Column:
    """The digest of a row's fields, each led by its length in bytes; a null field is a dash.

    A field given by name takes the place of the row's own.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with ``at``, their place in their tree, and ``size``, the tree's number of rows.

    Rows are dealt out by ranges of their order, so a large tree spreads over many tasks.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number is the partition's, shifted by 33 bits, plus the row's place in the partition.
    placed = stage(placed.withColumn("row", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("part", F.shiftright("row", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")
    parts = parts.select("tree", "part", shift.alias("shift"), F.sum("rows").over(tree).alias("size"))
    at = (F.col("row") + F.col("shift")).alias("at")
    return placed.join(stage(parts, f"{name}-parts"), ["tree", "part"]).select(*rows.columns, at, "size")


def _texts(data: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The bytes cut at the given places."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each family, and the states before its children."""
    for batch in batches:
        data, start, length = encoded(batch.column("children"))
        blocks, first, many = sha256.hex_blocks(data), start // sha256.BLOCK, length // sha256.BLOCK
        state = np.repeat(sha256.START[:, None], len(many), 1)
        before = np.empty((8, blocks.shape[1]), np.uint32)
        for i in range(int(many.max(initial=0))):
            rows = np.flatnonzero(many > i)
            child = first[rows] + i
            before[:, child] = state[:, rows]
            state[:, rows] = sha256.compressed(state[:, rows], blocks[:, child])
        digest = sha256.to_hex(sha256.ended(state, many))
        columns = [
            *batch.columns,
            _texts(sha256.packed(before), np.cumsum(many) * 32, pa.binary()),
            _texts(digest, np.arange(1, len(many) + 1) * sha256.BLOCK, pa.string()),
        ]
        yield pa.record_batch(columns, [*batch.schema.names, "states", "digest"])


def _levels(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of the trees, level by level: (tree, at, size, digest), and from the second level on children and states."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        family = F.floor(F.col("at") / FAN).alias("at")
        children = F.array_sort(F.collect_list(F.struct("at", "digest")))
        families = (
            levels[-1]
            .where("size > 1")
            .groupBy("tree", family)
            .agg(F.ceil(F.max("size") / FAN).alias("size"), F.transform(children, lambda x: x["digest"]).alias("children"))
            .withColumn("children", F.array_join("children", ""))
        )
        hashed = families.select("tree", "at", "size", "children").mapInArrow(_hashed, f"{_FAMILY}, states binary, digest string")
        levels.append(stage(hashed, f"{name}-level"))
        largest = -(-largest // FAN)
    return levels


def _with_steps(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest level's nodes with their subroot and the steps from there to the root.

    ``ends`` (tree, subroot, steps) says how the trees' own roots go on.
    """
    slot = F.col("at") % FAN
    letters = F.lit(sha256.BLOCK)
    step = F.struct(
        F.substr("kin_states", slot * 32 + 1, F.lit(32)).alias("state"),
        F.substr("kin", F.lit(1), slot * letters).alias("left"),
        F.substr("kin", (slot + 1) * letters + 1).alias("right"),
        (F.length("kin") / letters).cast("int").alias("digests"),
    )
    above = None
    for nodes in reversed(levels):
        found = nodes.where("size = 1").join(ends, "tree").select(*nodes.columns, "subroot", "steps")
        if above is not None:
            kin = [F.col("children").alias("kin"), F.col("states").alias("kin_states")]
            parents = above.select("tree", F.col("at").alias("up"), *kin, "subroot", "steps")
            inner = nodes.where("size > 1").withColumn("up", F.floor(F.col("at") / FAN)).join(parents, ["tree", "up"])
            found = found.unionByName(
                inner.select(*nodes.columns, "subroot", F.concat(F.array(step), "steps").alias("steps"))
            )
        above = found
    return above


@dataclass
class Manifest:
    """The written trees of a dataset."""

    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """The leaves with their source's digest and the steps to the root.

        A step has the hash state before the node, the digests left and right of
        it and the number of all of them.
        """
        no_steps = F.array().cast(f"array<{_STEP}>").alias("steps")
        root = self.top[0].sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("subroot"), no_steps)
        ends = _with_steps(self.top, root)
        ends = stage(ends.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "steps"), "manifest-sources")
        return _with_steps(self.sources, ends)


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (source, doc_id, digest); other columns stay with their rows."""
    # Names of trees: null comes before every source, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    leaves = stage(leaves.withColumn("tree", tree).drop("source"), "manifest-leaves")
    sources = _levels(_numbered(leaves, ["doc_id", "digest"], "manifest-rows"), "manifest")
    alone = [nodes.where("size = 1").select("tree", "digest") for nodes in sources]
    subroots = alone[0]
    for more in alone[1:]:
        subroots = subroots.unionByName(more)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top = _levels(_numbered(subroots, ["source"], "manifest-top"), "manifest-top")
    last = top[-1].select("digest").first()
    return Manifest(sources, top, last and last["digest"])


def _binary(values: pa.Array) -> np.ndarray:
    """The bytes of binary values, one after another."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8)


def _resumed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root that each row's digest leads to, from the states on its way."""
    for batch in batches:
        steps = batch.column("steps")
        flat, first = steps.values, steps.offsets.to_numpy()
        many_steps = np.diff(first)
        states = sha256.unpacked(_binary(flat.field("state")))
        data, start, length = encoded(flat.field("right"))
        right, begin, many = sha256.hex_blocks(data), start // sha256.BLOCK, length // sha256.BLOCK
        digests = flat.field("digests").to_numpy()
        now = sha256.hex_blocks(encoded(batch.column("start"))[0])
        for k in range(int(many_steps.max(initial=0))):
            rows = np.flatnonzero(many_steps > k)
            step = first[rows] + k
            state = sha256.compressed(states[:, step], now[:, rows])
            for i in range(int(many[step].max())):
                more = np.flatnonzero(many[step] > i)
                state[:, more] = sha256.compressed(state[:, more], right[:, begin[step[more]] + i])
            now[:, rows] = sha256.hex_blocks(sha256.to_hex(sha256.ended(state, digests[step])))
        text = np.ascontiguousarray(now.T).astype(">u4").view(np.uint8).reshape(-1)
        root = _texts(text, np.arange(1, batch.num_rows + 1) * sha256.BLOCK, pa.string())
        kept = [name for name in batch.schema.names if name not in ("start", "steps")]
        yield pa.record_batch([*map(batch.column, kept), root], [*kept, "folded_root"])


def verified(leaves: DataFrame) -> DataFrame:
    """Check every row, changed or not, against the manifest of the rows as they are in ``leaves``.

    ``leaves`` has (source, doc_id, digest, changed): ``changed`` is the digest of
    the row as found later, null if it is as it was. Returns per row doc_id, leaf,
    subroot, root, proof_sha256 (the digest of all siblings, from the leaf to the
    root), folded_root (the root that the row as found leads to) and verified.
    """
    manifest = build(leaves)
    proofs = manifest.proofs()
    siblings = F.array_join(F.transform("steps", lambda x: F.concat(x["left"], x["right"])), "")
    slim = F.transform("steps", lambda x: F.struct(x["state"].alias("state"), x["right"].alias("right"), x["digests"].alias("digests")))
    rows = proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.sha2(siblings, 256).alias("proof_sha256"),
        F.coalesce("changed", "digest").alias("start"),
        slim.alias("steps"),
    )
    kept = rows.drop("start", "steps").schema
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)
    root = F.lit(manifest.root).cast("string")
    return rows.mapInArrow(_resumed, f"{schema}, folded_root string").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
