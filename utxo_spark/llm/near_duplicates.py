"""Near duplicates: groups of documents that a chain of similar texts connects.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100. Documents with equal sets count as
one, named by a 64-bit digest of the set.

1. Every set is written under signatures that any similar set shares with it
   (``near_signatures``). One shuffle by signature brings them together.
2. Each set is compared with the most central set under one of its signatures,
   the one it shares most signatures with. That already ties the members of a
   large group of copies together without meeting in pairs.
3. What is still apart is compared with its other central partners, and last
   every two sets that share enough signatures and are not in one group
   yet. No link between two groups is missed, and links within a group are
   never all listed.

Every comparison is exact: it counts the common shingles of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxo_spark.llm import count_min
from utxo_spark.llm.near_signatures import FEW, SPARE, shingle_sets, signatures
from utxo_spark.llm.shared import keyed, merge_all, row_key, stage
from utxo_spark.llm.words import mix, slices
from utxo_spark.operators.clusters import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
# Size of the filter (2**bits cells) that names the sets to be compared, and the
# sets a task remembers in order not to write copies again.
FILTER_BITS = 25
REMEMBERED = 1_000_000
# Bytes kept of each shingle for comparisons.
SHINGLE_BYTES = 5


def _names(shingle: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    size = np.bincount(text, minlength=texts)
    name = np.zeros(texts, np.uint64)
    np.add.at(name, text, mix(shingle))
    return mix(name + size.astype(np.uint64)).view(np.int64), size


class _Seen:
    """The sets a task has written already, as far as it remembers."""

    def __init__(self):
        self.names: set[int] = set()

    def new(self, name: np.ndarray) -> np.ndarray:
        fresh = np.zeros(len(name), bool)
        fresh[np.unique(name, return_index=True)[1]] = True
        fresh &= np.fromiter((x not in self.names for x in name.tolist()), bool, len(name))
        if len(self.names) > REMEMBERED:
            self.names.clear()
        self.names.update(name.tolist())
        return fresh


def shingled(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, node) per document; node names the shingle set and is null if it is empty."""
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            _, shingle, text = shingle_sets(rows.column("text"), length)
            name, size = _names(shingle, text, rows.num_rows)
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(name, mask=size == 0)],
                ["doc_id", "n_shingles", "node"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.simpleString()}, n_shingles long, node long")


def _signed(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(signature, node) of all different sets; a copy may appear once a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for rows in slices(batches):
            _, shingle, text = shingle_sets(rows.column("text"), length)
            name, _ = _names(shingle, text, rows.num_rows)
            new = seen.new(name)
            own = new[text]
            signature, of = signatures(shingle[own], text[own], rows.num_rows, percent)
            yield pa.record_batch([pa.array(signature.view(np.int64)), pa.array(name[of])], ["signature", "node"])

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(node, elements) of the sets named in ``wanted``, and of few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = count_min.Counter(FILTER_BITS)
        for batch in batches:
            counter.add(batch.column("node").to_numpy().view(np.uint64))
        yield pa.record_batch([pa.array([counter.packed()], pa.binary())], ["sketch"])

    spark = docs.sparkSession
    names = merge_all(wanted.select("node").mapInArrow(count, "sketch binary"), count_min.merge)
    names = spark.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, seen = count_min.Estimates(names.value, 1), _Seen()
        for rows in slices(batches):
            _, shingle, text = shingle_sets(rows.column("text"), length)
            name, size = _names(shingle, text, rows.num_rows)
            chosen = np.flatnonzero(listed.reached(name.view(np.uint64)) & (size > 0) & seen.new(name))
            end = np.cumsum(size)
            low = shingle.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES]
            yield pa.record_batch(
                [pa.array(name[chosen]), pa.array([low[end[i] - size[i] : end[i]].tobytes() for i in chosen], pa.binary())],
                ["node", "elements"],
            )

    return docs.select("text").mapInArrow(run, "node long, elements binary").dropDuplicates(["node"])


def _elements(packed: pa.Buffer) -> np.ndarray:
    out = np.zeros((len(packed) // SHINGLE_BYTES, 8), np.uint8)
    out[:, :SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES)
    return out.view(np.uint64)[:, 0]


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = []
            for a, b in zip(rows.column("a"), rows.column("b"), strict=True):
                a, b = _elements(a.as_buffer()), _elements(b.as_buffer())
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield rows.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("u"), F.col("elements").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("elements").alias("b"))
    return pairs.select("u", "v").join(left, "u").join(right, "v").mapInArrow(run, "u long, v long")


def _least_shared(size: Column, percent: int) -> Column:
    """Signatures that two similar sets have in common at least, if the smaller one has this size."""
    differ = F.floor((100 - percent) * 2 * size / (100 + percent))
    return F.when(size < FEW, 1).otherwise(1 + F.floor(differ / SPARE))


def _met(signed: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """(signature, node, size, root) where different sets meet; root is the most central of them."""
    signed = signed.repartition("signature")
    # The bounds read the same shuffle as the rows they are joined to. Few
    # signatures have two sets, so their side is hashed and the rows stay unsorted.
    bounds = signed.groupBy("signature").agg(F.min("node").alias("root"), F.max("node").alias("top"))
    bounds = bounds.where("root < top").select("signature", "root")
    met = stage(signed.join(bounds.hint("shuffle_hash"), "signature").distinct(), "near-met")
    # A similar set has at least ``percent`` percent of the size, and is met as often as its size asks for.
    sizes = named.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"))
    smallest = F.ceil(F.col("size") * percent / 100)
    often = met.groupBy("node").count().join(sizes, "node").where(F.col("count") >= _least_shared(smallest, percent))
    # The original of many edited copies meets others under nearly all its signatures, a copy
    # only where it is unedited. The set met most for its size is therefore compared with first.
    often = often.select("node", "size", (F.col("count") / F.col("size")).alias("central"))
    met = met.drop("root").join(often, "node")
    roots = met.groupBy("signature").agg(F.max(F.struct("central", "node")).alias("root"), F.count("*").alias("sets"))
    roots = roots.where("sets > 1").select("signature", F.col("root.node").alias("root"))
    return stage(met.drop("central").join(roots, "signature"), "near-met-often")


def near_duplicate_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id of the document's group. A document
    with a null or wordless text is in a group of its own. Rows with equal
    texts are always in one group; a null doc_id gets the smallest known id of
    its group, or null.
    """
    named = stage(shingled(docs, length), "near-sets")
    met = _met(_signed(docs, length, percent), named, percent)
    stars = stage(
        met.where("node != root")
        .groupBy(F.col("node").alias("u"), F.col("root").alias("v"))
        .agg(F.count("*").alias("shared")),
        "near-stars",
    )
    sets = stage(_sets(docs, met.select("node").distinct(), length), "near-elements")
    best = stars.groupBy("u").agg(F.max_by("v", F.struct("shared", "v")).alias("v"))
    links = stage(_linked(best, sets, percent), "near-links")
    for pairs in (lambda group: _apart(stars, group), lambda group: _met_apart(met, group, sets, percent)):
        more = stage(_linked(pairs(_groups(links)), sets, percent), "near-links")
        links = links.unionByName(more)
    groups = _groups(links)
    joined = named.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    least = joined.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, all columns: the one with the smallest doc_id.

    Rows without an id stay only if no row of their group has one. Of different
    texts with the smallest id one stays, and of several rows with equal id and text.
    """
    # Ids may be missing or stand for several texts, so rows are told apart by id and text.
    groups = stage(near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text")), "near-components")
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    again = groups.groupBy(F.col("doc_id").alias("key")).count().where("count > 1").select("key")
    left = keyed(docs).join(gone, "key", "left_anti")
    # Rows that occur more than once are few; only their texts are shuffled.
    again = stage(again, "near-repeated-rows")
    once = left.join(again, "key", "left_anti").unionByName(left.join(again, "key", "left_semi").dropDuplicates(["key"]))
    return once.select("doc.*")


def _groups(links: DataFrame) -> DataFrame:
    return stage(connected_components(links), "near-groups")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (u, v) that are not in one group yet."""
    for side in ("u", "v"):
        part = groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_part"))
        pairs = pairs.join(part, side, "left").withColumn(f"{side}_part", F.coalesce(f"{side}_part", side))
    return pairs.where("u_part != v_part").select("u", "v")


def _met_apart(met: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different groups that may still be similar, each once.

    The shingles of the sets left are put in one order, the rarest first. Two
    similar sets have one of their first shingles in common. A set that is for
    the most part a common passage begins with what is its own and meets nobody.
    """
    part = met.join(groups, "node", "left").select("signature", "node", "size", F.coalesce("component", "node").alias("part"))
    mixed = part.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    left = part.join(mixed.select("signature"), "signature", "left_semi").select("node", "size", "part").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own = [_elements(x.as_buffer()) for x in rows.column("elements")]
            row = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
            named = rows.select(["node", "size", "part"]).take(row)
            yield named.append_column("element", pa.array(np.concatenate(own).astype(np.int64)))

    schema = "node long, size long, part long, element long"
    elements = stage(left.join(sets, "node").select("node", "size", "part", "elements").mapInArrow(run, schema), "near-left")
    by_part = elements.groupBy("element", "part").agg(F.count("*").alias("n"))
    common = by_part.groupBy("element").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("main")
    )
    order = F.row_number().over(Window.partitionBy("node").orderBy("n", "element"))
    first = F.floor(F.col("size") * (100 - percent) / 100) + 1
    head = elements.join(common, "element").withColumn("rank", order).where((F.col("rank") <= first) & (F.col("parts") > 1))
    # "after" counts the shingles from this one on.
    after = (F.col("size") - F.col("rank") + 1).alias("after")
    head = stage(head.select("element", "node", "size", after, "part", "main"), "near-heads")
    # The largest group under a shingle is not paired with itself.
    a = head.where("part != main").select("element", *(F.col(x).alias(f"a_{x}") for x in ("node", "size", "after", "part")))
    # Two sets have nothing in common before their first common shingle, so enough must follow it in both.
    alike = F.least("after", "a_after") * (100 + percent) >= (F.col("size") + F.col("a_size")) * percent
    return (
        a.join(head, "element")
        .where((F.col("part") != F.col("a_part")) & alike)
        .select(F.least("node", "a_node").alias("u"), F.greatest("node", "a_node").alias("v"))
        .distinct()
    )
