"""Propagate scores along the weighted edges of a graph for a fixed number of iterations.

`nodes` has a `node` column. `edges` has a `weight`, and a `source` and `target` referencing nodes.

Edges are shuffled once and cached, so each iteration shuffles only one value per node. A node with
more edges than the mean partition size, such as a home page, is sharded to avoid straggler tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from clickmill.session import checkpoint, get_shuffle_partitions, stage

MIN_EDGES_PER_TASK = 20_000
STEPS_PER_CHECKPOINT = 5

# ID of a virtual sink vertex holding the total score of dangling nodes (no outgoing edges).
_DANGLING_SINK_ID = -1


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int | None = None,
) -> DataFrame:
    """Return `nodes` with their PageRank as `score`, starting from uniform scores that sum to 1.

    A node distributes its score in proportion to its edge weights. Dangling nodes distribute theirs
    uniformly through a virtual sink vertex, which avoids a global aggregation in each iteration.
    """
    vertices = _index_vertices(nodes, edges)
    uniform_score = 1 / max(vertices.count(), 1)
    edge_gain = col("weight") / col("source_weight") * damping
    sink_links = vertices.withColumns(
        {"sender": lit(_DANGLING_SINK_ID), "gain": lit(damping * uniform_score)}
    )
    links = _links(vertices, edges, edge_gain).unionByName(
        sink_links, allowMissingColumns=True
    )

    def sum_with_sink(df: DataFrame, by: list[str], *columns: str) -> DataFrame:
        """Sum `columns` per group, also adding each dangling node's values to the sink vertex."""
        target_ids = expr(
            f"explode(if(out_weight IS NULL, array(id, {_DANGLING_SINK_ID}), array(id)))"
        )
        totals = (F.sum(column).alias(column) for column in columns)
        return df.withColumn("id", target_ids).groupBy(*by).agg(*totals)

    initial_scores = vertices.withColumns(
        {"value": lit(uniform_score), "base": lit((1 - damping) * uniform_score)}
    )
    scores = _iterate(
        sum_with_sink(initial_scores, ["id"], "value", "base"),
        sum_with_sink(links, ["sender", "id"], "gain"),
        iterations,
        edges_per_shard,
    )
    return vertices.join(scores, "id").select(
        *nodes.columns, col("value").alias("score")
    )


def propagate_scores(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    edges_per_shard: int | None = None,
) -> DataFrame:
    """Return `nodes` with a `score` that starts at 0 and is updated synchronously.

    Each iteration sets a node's score to its `base` plus the sum, over its incoming edges, of
    `weight` times the source's score.
    """
    vertices = _index_vertices(nodes, edges)
    initial_scores = vertices.select("id", "base", lit(0.0).alias("value"))
    scores = _iterate(
        initial_scores,
        _links(vertices, edges, col("weight")),
        iterations,
        edges_per_shard,
    )
    return vertices.join(scores, "id").select(
        *nodes.columns, col("value").alias("score")
    )


def _index_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's total `out_weight` and a numeric `id`, which shuffles faster than its name."""
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    indexed = nodes.join(out_weights, "node", "left").withColumn(
        "id", monotonically_increasing_id()
    )
    return stage(indexed)


def _links(vertices: DataFrame, edges: DataFrame, gain: Column) -> DataFrame:
    """Map edges to vertex IDs (`sender` to `id`), with `gain` and the target's `out_weight`."""
    sources = vertices.selectExpr(
        "node AS source", "id AS sender", "out_weight AS source_weight"
    )
    targets = vertices.selectExpr("node AS target", "id", "out_weight")
    joined = edges.join(sources, "source").join(targets, "target")
    return joined.select("sender", "id", "out_weight", gain.alias("gain"))


def _iterate(
    initial_scores: DataFrame, links: DataFrame, steps: int, edges_per_shard: int | None
) -> DataFrame:
    """Return `id` and `value` after `steps` iterations of `base + sum(gain * sender value)`."""
    # A self-loop supplies each vertex's base and retains vertices with no incoming edges.
    self_loops = initial_scores.selectExpr("id AS sender", "id", "0D AS gain", "base")
    links = stage(
        links.selectExpr("sender", "id", "gain", "0D AS base").union(self_loops)
    )
    link_count = links.count()
    num_partitions = min(
        get_shuffle_partitions(links.sparkSession), link_count // MIN_EDGES_PER_TASK + 1
    )
    num_shards = _sender_shard_count(
        links, edges_per_shard or link_count // num_partitions + 1
    )
    join_keys = ["sender", "shard"]
    cached_links = (
        links.withColumn("shard", pmod(F.hash("id"), num_shards))
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    shard_ids = explode(sequence(lit(0), num_shards - 1))
    updated_value = expr("sum(base + gain * value) AS value")
    values = initial_scores.select("id", "value")
    try:
        cached_links.count()
        for step in range(1, steps + 1):
            messages = values.toDF("sender", "value").withColumn("shard", shard_ids)
            values = (
                cached_links.join(messages.hint("merge"), join_keys)
                .groupBy("id")
                .agg(updated_value)
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = checkpoint(values)
    finally:
        cached_links.unpersist()
    return values


def _sender_shard_count(links: DataFrame, edges_per_shard: int) -> Column:
    """Return the shard count for each `sender`: 1 unless its out-degree exceeds `edges_per_shard`.

    The number of hubs above the mean partition size cannot exceed the number of partitions, which
    bounds the collect.
    """
    hub_degrees = dict(
        links.groupBy("sender").count().filter(col("count") > edges_per_shard).collect()
    )
    num_shards = math.ceil(max(hub_degrees.values(), default=1) / edges_per_shard)
    return when(col("sender").isin(list(hub_degrees)), num_shards).otherwise(1)
