"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of iterations is logarithmic in the length of the longest chain. No step collects a
node's neighbours: each aggregates their minimum and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from deedflow.operators.joins import skew_aware_join
from deedflow.sources.scratch import stage


def build_shared_key_edges(node_keys: DataFrame) -> DataFrame:
    """Connect all ``node`` values that share a ``key``, using a star per key instead of all pairs."""
    key_stats = node_keys.groupBy("key").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    shared_keys = stage(
        key_stats.filter(col("size") > 1).select("key", "root"), "shared-keys"
    )
    return skew_aware_join(
        node_keys, shared_keys, ["key"], "inner", spread_by="node"
    ).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with the minimum node of its component
    as ``root``. The roots themselves have no row in the result.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = stage(_drop_self_loops(oriented_edges), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    return edges


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges), ["node"], "inner", spread_by="root"
    )
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _drop_self_loops(
        joined.select(new_node.alias("node"), col("lowest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_higher")).union(
        edges.select("root", lit(False))
    )
    is_unconverged = (bool_or("is_higher") & (count("*") > 1)).alias("is_open")
    return endpoints.groupBy("node").agg(is_unconverged).filter("is_open").isEmpty()
