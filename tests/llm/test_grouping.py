"""Tests for salted joins on skewed keys and for clustering bucket members."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from clickmill.llm import grouping
from clickmill.llm.frames import SHUFFLE_CLEANUP_CONF, salted_join, store
from clickmill.llm.grouping import cluster_members
from tests.frames import make_df, collect_tuples
from tests.llm.corpora import connected_components


def test_clusters_are_complete_when_pivots_have_no_matches(spark):
    rng = random.Random(1)
    anchor_flags = {
        (rng.randrange(6), n): rng.random() < 0.4 for n in [*range(150)] * 2
    }
    members_df = make_df(
        spark,
        "bucket long, id long, anchor boolean, rank long, item long",
        [
            (bucket, n, is_anchor, n, n)
            for (bucket, n), is_anchor in anchor_flags.items()
        ],
    )

    def verify(pairs_df):
        return pairs_df.filter("(target - source) % 13 = 0")

    groups_df = cluster_members(
        members_df, lambda a, b: F.abs(a - b) < 40, verify, store
    )
    edges = [
        (a[1], b[1])
        for a, b in combinations(anchor_flags, 2)
        if a[0] == b[0]
        and (anchor_flags[a] or anchor_flags[b])
        and abs(a[1] - b[1]) in (13, 26, 39)
    ]
    components = connected_components(range(150), edges)
    expected = [(n, min(group)) for n, group in components.items() if len(group) > 1]
    assert sorted(collect_tuples(groups_df)) == expected


@pytest.mark.parametrize("strangers", [10, 6_000])
def test_duplicates_matching_no_pivot_avoid_all_pairs_comparison(spark, strangers):
    duplicate_ids = range(strangers, strangers + 600)
    pair_counts = []
    # Among the otherwise unrelated items, 8 and 9 match. Sampling is unlikely to find that pair.
    items = {n: n for n in range(strangers)} | {9: 8} | dict.fromkeys(duplicate_ids, -1)
    members_df = make_df(
        spark,
        "bucket long, id long, anchor boolean, rank long, item long",
        [(0, n, True, n, item) for n, item in items.items()],
    )

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    groups_df = cluster_members(members_df, lambda a, b: a == b, verify, store)
    assert sorted(collect_tuples(groups_df)) == [
        (8, 8),
        (9, 8),
        *((n, strangers) for n in duplicate_ids),
    ]
    assert sum(pair_counts) < 15 * len(duplicate_ids)


def test_items_sharing_multiple_buckets_are_paired_once(spark):
    members_df = make_df(
        spark,
        "bucket long, id long, anchor boolean, rank long, item long, group long",
        [(bucket, n, True, n, n, n) for bucket in range(20) for n in range(30)],
    )
    unresolved_members_df = store(
        members_df.join(grouping._find_unresolved_buckets(members_df), "bucket")
    )
    pairs_df = grouping._pair_across_groups(unresolved_members_df).selectExpr(
        "a.id AS a", "b.id AS b"
    )
    assert sorted(collect_tuples(pairs_df)) == list(combinations(range(30), 2))


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).withColumn("key", expr("if(id % 2 = 0, -1, id)"))
    lookup_df = store(skewed_df.groupBy("key").agg(count("*").alias("size")))
    joined_df = salted_join(skewed_df, lookup_df, "key", "id")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
