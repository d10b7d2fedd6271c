"""Tests for hash-tree sharding: weighted distribution, rebalancing and slot assignment."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm.sharding import Shard, ShardTree, assign_shards
from tests.frames import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    keeps_clashing_columns,
    collect_dicts,
)

ROW_COUNT = 40_000
TREE = ShardTree.regular(16)


@pytest.fixture
def moves(spark):
    """Return a function that counts rows reassigned between two trees, by (old, new) shard."""

    def count_moves(old_tree, new_tree):
        assignments_df = spark.range(ROW_COUNT).select(
            *(tree.locate(col("id")) for tree in (old_tree, new_tree))
        )
        return Counter(
            pair
            for pair in collect_tuples(assignments_df.toDF("old", "new"))
            if pair[0] != pair[1]
        )

    return count_moves


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        [replace(shard, weight=shard.number % 5) for shard in TREE.shards[:11]]
    )
    sizes = dict(
        collect_tuples(
            spark.range(ROW_COUNT)
            .groupBy(tree.locate(col("id")).alias("shard"))
            .count()
        )
    )
    total_weight = sum(shard.weight for shard in tree.shards)
    expected = {
        shard.number: ROW_COUNT * shard.weight / total_weight
        for shard in tree.shards
        if shard.weight
    }
    assert sizes == pytest.approx(expected, rel=0.1)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(moves):
    move_counts = moves(TREE, ShardTree.regular(17))
    assert set(move_counts) == {(old, 16) for old in range(16)}
    assert move_counts.total() == pytest.approx(ROW_COUNT / 17, rel=0.1)


def test_rows_move_only_into_subtrees_that_gain_weight(moves):
    reweighted_tree = ShardTree([replace(TREE.shards[0], weight=3), *TREE.shards[1:]])
    for old, new in moves(TREE, reweighted_tree):
        assert new < (8 if old >= 8 else 4 if old >= 4 else 1)


def test_adding_shard_to_pinned_rack_does_not_affect_other_racks(moves):
    expanded_tree = ShardTree(
        [*TREE.shards, Shard(16, "region-0", "rack-0")], {("region-0", "rack-0"): 4}
    )
    assert set(moves(TREE, expanded_tree)) == {(old, 16) for old in range(4)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    docs = [
        *((n, "same") for n in range(500)),
        *((None, str(n)) for n in range(250)),
        *EDGE_CASE_DOCS,
    ]
    placements = []
    for num_partitions in (8, 3):
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        input_df = (
            make_corpus(spark, docs)
            .withColumn("slot", lit("old"))
            .repartition(num_partitions)
        )
        rows = collect_dicts(assign_shards(input_df, TREE))
        placements.append(
            {(x["shard"], x["slot"]): (x["doc_id"], x["text"]) for x in rows}
        )
    assert placements[0] == placements[1] and keeps_clashing_columns(rows)
    assert Counter(placements[0].values()) == Counter(docs)
    assert all(
        slot == 0 or (shard, slot - 1) in placements[0] for shard, slot in placements[0]
    )
    shards_by_doc_id = defaultdict(set)
    for row in rows:
        shards_by_doc_id[row["doc_id"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(assign_shards(make_corpus(spark, []), TREE)) == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_tree_rejects_zero_total_weight_or_duplicate_shards(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
