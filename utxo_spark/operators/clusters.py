"""Address clusters by common input ownership.

Addresses whose outputs are spent together as inputs of one transaction are
taken to have one owner; clusters are the connected components of that
relation. No transaction emits all pairs of its input addresses: each input
address is linked to the smallest address of its transaction (a star), so
edges grow with inputs, not with their square.

Components come from alternating large-star and small-star rounds (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond", SoCC 2014): each round is a grouped minimum and a join
over the edge list, the edge list never grows, and the rounds converge in a
number logarithmic in the component size. Every round is checkpointed. A hot
address only meets aggregations (partial minimum) and joins that adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.sources.store import cut_lineage


def input_owner_edges(resolved: DataFrame) -> DataFrame:
    """(u, v) edges linking each input address to the smallest input address of its transaction."""
    listed = resolved.select("block_height", "txid", F.explode("addresses").alias("address")).distinct()
    smallest = listed.groupBy("block_height", "txid").agg(F.min("address").alias("root"))
    return (
        listed.join(smallest, ["block_height", "txid"])
        .where(F.col("address") != F.col("root"))
        .select(F.col("address").alias("u"), F.col("root").alias("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    kept = least.select("u", F.col("m").alias("v"))
    return moved.unionByName(kept).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v); the
    component is named by its smallest node."""
    current = cut_lineage(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        # Edges always point from the larger node to the smaller one, so the
        # rounds are done when the edges form stars: no edge points at a node
        # that has an edge of its own.
        inner = current.join(current.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
        if inner.limit(1).count() == 0:
            break
    nodes = _both_ways(current).select(F.col("u").alias("node")).distinct()
    # After convergence every component is a star around its smallest node.
    pointer = current.groupBy("u").agg(F.min("v").alias("c"))
    return (
        nodes.join(pointer, nodes["node"] == pointer["u"], "left")
        .select("node", F.least(F.coalesce("c", "node"), F.col("node")).alias("component"))
    )


def address_clusters(resolved: DataFrame) -> DataFrame:
    """Every address that has spent an output, with its ownership cluster and the cluster's size.

    The cluster is named by its smallest address; an address never spent
    together with another forms a cluster of its own.
    """
    # Spent address lists feed both the edges and the list of spenders; they
    # are materialised once, narrow, instead of re-deriving the spend link twice.
    spent = cut_lineage(resolved.select("block_height", "txid", "addresses"))
    spenders = spent.select(F.explode("addresses").alias("address")).distinct()
    components = connected_components(input_owner_edges(spent))
    labelled = spenders.join(components, spenders["address"] == components["node"], "left").select(
        "address", F.coalesce("component", "address").alias("cluster")
    )
    sizes = labelled.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return labelled.join(sizes, "cluster").select("address", "cluster", "cluster_size")
