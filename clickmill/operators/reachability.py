"""Graph reachability and connectivity. Whole-graph algorithms take logarithmically many passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from clickmill.operators.joins import null_safe_join
from clickmill.session import stage


def reachable_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `node` in `start_nodes` or reachable from them along directed `edges`.

    Uses breadth-first search: one pass per hop, expanding only the frontier, with no node pairs.
    """
    visited = stage(start_nodes.select("node", lit(0).alias("hops")).distinct())
    hops = 0
    while not (frontier := visited.filter(col("hops") == hops)).isEmpty():
        hops += 1
        out_edges = edges.join(frontier, col("source") == col("node"), "left_semi")
        candidates = visited.union(out_edges.select("target", lit(hops)))
        visited = stage(candidates.groupBy("node").agg(F.min("hops").alias("hops")))
    return visited.select("node")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return `source`, `target` and minimum `hops` for all pairs connected by a directed path.

    Uses path doubling: once all paths of up to n hops are known, those of exactly n are extended by
    every known path. Cycles need no special handling, since they never shorten a path.
    """
    paths = stage(
        edges.select("source", "target").distinct().withColumn("hops", lit(1))
    )
    max_hops = 1
    while not (longest_paths := paths.filter(col("hops") == max_hops)).isEmpty():
        extended = (
            longest_paths.select("source", col("target").alias("via"))
            .join(paths.withColumnRenamed("source", "via"), "via")
            .select("source", "target", (col("hops") + max_hops).alias("hops"))
        )
        candidates = paths.unionByName(extended)
        paths = stage(
            candidates.groupBy("source", "target").agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, omitting the minimum nodes.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star centred on its minimum node. Neither step adds edges or builds adjacency lists.
    """
    links = stage(_links(edges, "source", "target").distinct())
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)).distinct())
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _links(edges: DataFrame, source: str, target: str) -> DataFrame:
    return edges.filter(col(source) != col(target)).select(
        greatest(source, target).alias("high"), least(source, target).alias("low")
    )


def _min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(links, _min_neighbours(links, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(links, _min_neighbours(links, "high"), ["high"])
    member = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(member.alias("high"), col("least").alias("low"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
