"""Assign rows to shards using a weighted hierarchy of regions, racks and shards.

Each level uses weighted rendezvous hashing (the CRUSH straw buckets of Weil et al., 2006): every
child scores `ln(u) / weight`, where `u` is a hash of the row key and the child name, and the
highest score is selected. Selection probability is proportional to weight, and a child's score is
independent of its siblings. When weights change, rows therefore only move into a subtree that
gained weight or out of one that lost weight.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    from_json,
    get,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from clickmill.llm.frames import row_struct
from clickmill.session import get_shuffle_partitions

LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Set its weight to zero to drain it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy where each node's weight is the sum of its children's.

    `pinned` overrides the weight of a `(region,)` or `(region, rack)` path, so that shards can be
    added there without moving any rows into or out of that subtree.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number")
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError("Weights must be positive, or zero for some of the shards")

    @classmethod
    def regular(
        cls, num_shards: int, per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0, in rack and region order.

        Adding a shard in a new region only moves rows to that shard. Adding one to an existing
        region also moves rows to the other shards there, offsetting the rows they lose to it.
        """
        per_region = per_rack * racks_per_region
        return cls(
            [
                Shard(n, f"region-{n // per_region}", f"rack-{n // per_rack}")
                for n in range(num_shards)
            ]
        )

    def locate(self, key: Column) -> Column:
        """Return the shard number for `key`. Null keys are hashed like any other value."""
        key_hash, node = xxhash64(key), lit(0)

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
            ) / 2**52
            return struct(
                ln(uniform) / child["weight"], child["target"].alias("target")
            )

        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), LEVEL_SCHEMA), node)
            node = array_max(transform(children, score_child))["target"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return each node's children and their next-level indices, by level from the root down."""
        nodes = {
            (shard.region, shard.rack, str(shard.number)): (shard.weight, shard.number)
            for shard in self.shards
            if shard.weight
        }
        levels = []
        while () not in nodes:
            children_by_parent = defaultdict(list)
            for path, (weight, target) in nodes.items():
                child = {"name": "/".join(path), "weight": weight, "target": target}
                children_by_parent[path[:-1]].append(child)
            levels.insert(0, list(children_by_parent.values()))
            nodes = {
                path: (
                    self.pinned.get(path, sum(child["weight"] for child in children)),
                    index,
                )
                for index, (path, children) in enumerate(children_by_parent.items())
            }
        return levels


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    tiebreakers: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `shard`, determined only by `key`, and `slot`, the zero-based position in that shard.

    Slots are ordered by a hash of the key and `tiebreakers`, giving each shard a deterministic
    pseudorandom order. Rows with the same key, including null, share a shard and get distinct
    slots. Existing `shard` and `slot` columns are replaced. Empty input produces empty output.

    To avoid sorting a whole shard in one task, shards are split into hash ranges whose row counts
    determine the slot offsets. This reads `df` twice, so it must be deterministic.
    """
    ranges_per_shard = 16 * get_shuffle_partitions(df.sparkSession) // len(tree.shards)
    sort_key = shiftrightunsigned(xxhash64(key, *tiebreakers), 1)
    sharded_df = df.select(
        row_struct(df, "shard", "slot"),
        tree.locate(col(key)).alias("shard"),
        shiftright(sort_key, 63 - ranges_per_shard.bit_length()).alias("range"),
        sort_key.alias("order"),
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "range").count().withColumn("offset", range_offset)
    )
    rank_in_range = row_number().over(
        Window.partitionBy("shard", "range").orderBy("order")
    )
    # Safe to broadcast: the offsets are bounded by one row per shard or 32 per shuffle partition.
    return sharded_df.join(broadcast(offsets_df), ["shard", "range"], "left").select(
        "row.*", "shard", (col("offset") + rank_in_range - 1).alias("slot")
    )
