"""Cluster similar items into connected components without comparing all pairs of duplicates.

The caller assigns items to buckets so that any two similar items share at least one. The first
pass compares each bucket's pivot with its other members, linking n duplicates of the pivot in n
comparisons. Other duplicates are linked by increasingly large samples of pairs, since a few random
partners per member are enough to connect them. Members that are already connected are never
compared again. Once a sample shows that few cross-group candidate pairs remain, all of them are
compared, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.frames import Materializer, num_slices, salted_join
from clickmill.operators.reachability import connected_components

MEMBER_COLUMNS = ("bucket", "id", "anchor", "rank", "item")

# Approximate factor by which the number of partners sampled per member grows with each pass.
PARTNER_GROWTH = 16


def cluster_members(
    members: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Return the `id` and `group` of every item that is linked to another.

    `members` has one row per `bucket` and `id`. Two members are compared only if at least one is
    an `anchor` in that bucket, and pivots are chosen by lowest `rank`. `is_candidate` is a cheap
    predicate on two `item` values. `verify` filters materialized (`source`, `target`) id pairs.
    An optional `bucket_size` column lets the first pass skip the search for large buckets.
    """

    def select_candidates(member_pairs: DataFrame) -> DataFrame:
        pair_key = (
            least("a.id", "b.id").alias("source"),
            greatest("a.id", "b.id").alias("target"),
        )
        pairs = member_pairs.filter(is_candidate(col("a.item"), col("b.item"))).groupBy(
            *pair_key
        )
        return materialize(pairs.agg(F.sum("weight").alias("weight")))

    spark = members.sparkSession
    has_bucket_size = "bucket_size" in members.columns
    slice_cols = (
        [num_slices(spark, col("bucket_size")).alias("slices")]
        if has_bucket_size
        else []
    )
    members = members.select(*MEMBER_COLUMNS, *slice_cols, col("id").alias("group"))
    groups = members.select("id", "group").limit(0)
    sample_size, is_last_pass = 1, False
    while not is_last_pass:
        buckets = materialize(_find_unresolved_buckets(members))
        total_size, max_bucket_size = buckets.agg(F.sum("size"), F.max("size")).first()
        if not total_size:
            break
        bucket_members = materialize(salted_join(members, buckets, "bucket", "id"))
        if sample_size == 1:
            candidates = select_candidates(_pair_with_pivots(bucket_members))
            is_fully_compared = col("id") == col("pivot.id")
        else:
            is_last_pass = max_bucket_size <= sample_size
            if not is_last_pass:
                candidates = select_candidates(
                    _pair_across_groups(bucket_members, sample_size)
                )
                is_last_pass = (
                    candidates.agg(F.sum("weight")).first()[0] or 0
                ) <= total_size
            if is_last_pass:
                candidates = select_candidates(_pair_across_groups(bucket_members))
            is_fully_compared = col("size") <= sample_size
        if not candidates.isEmpty():
            edges = (
                verify(candidates.drop("weight"))
                .select("source", "target")
                .union(groups)
            )
            groups = connected_components(edges).toDF("id", "group")
        members = (
            bucket_members.filter(~is_fully_compared)
            .select(*MEMBER_COLUMNS, num_slices(spark, col("size")).alias("slices"))
            .join(groups, "id", "left")
            .withColumn("group", coalesce("group", "id"))
        )
        sample_size *= PARTNER_GROWTH
    return groups.union(groups.select("group", "group").distinct())


def with_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add `source_value` and `target_value` from an (id, value) table.

    The joins are salted because pivot ids are hot keys.
    """
    joined = pairs
    for side, other in (("target", "source"), ("source", "target")):
        key_counts = pairs.groupBy(side).agg(count("*").alias("size"))
        joined = salted_join(
            joined, values.toDF(side, f"{side}_value"), side, other, key_counts
        )
    return joined


def with_leaders(
    items: DataFrame, groups: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add `leader`, the group's minimum `first`, to `items` with columns `id` and `first`."""
    aggregates = (F.min("first").alias("leader"), count("*").alias("size"))
    leaders = materialize(items.join(groups, "id").groupBy("group").agg(*aggregates))
    leader_by_id = salted_join(groups, leaders, "group", "id").select("id", "leader")
    return items.join(leader_by_id, "id", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _member_struct() -> Column:
    return struct("rank", "id", "group", "item")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that have multiple groups and at least one anchor.

    Each bucket's pivot comes from its smallest group with an anchor.
    """
    size = col("size")
    anchor_count = col("anchors")
    best_anchor = col("best")
    bucket_cols = [name for name in ("bucket", "slices") if name in members.columns]
    per_group = members.groupBy(*bucket_cols, "group").agg(
        count("*").alias("size"),
        count_if("anchor").alias("anchors"),
        F.min(when(col("anchor"), _member_struct())).alias("best"),
    )
    per_bucket = per_group.groupBy(*bucket_cols).agg(
        count("*").alias("groups"),
        F.sum(size).alias("size"),
        F.sum(anchor_count).alias("anchors"),
        F.max(struct(size, "group"))["group"].alias("largest"),
        F.min(when(best_anchor.isNotNull(), struct(size, best_anchor)))["best"].alias(
            "pivot"
        ),
    )
    return per_bucket.filter((col("groups") > 1) & (anchor_count > 0))


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    outside_pivot_group = members.filter(col("group") != col("pivot.group"))
    pairs = outside_pivot_group.select(
        col("pivot").alias("a"), _member_struct().alias("b")
    )
    return pairs.withColumn("weight", lit(1))


def _pair_across_groups(
    members: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Generate cross-group pairs within each bucket using a salted self-join.

    Each member outside its bucket's largest group probes the slices of its potential partners.
    Items with a large overlap share many buckets, so two items with the same `home` (the largest
    bucket in which an item is an anchor) are paired only there. If two members could probe each
    other, only the pair probed by the lower id is kept.

    With `sample_size`, each slice holds about that many members, and a member probes one slice at
    random. Each sampled pair then represents `weight` pairs.
    """
    home_bucket = max_by("bucket", when(col("anchor"), struct("size", "bucket"))).alias(
        "home"
    )
    members = members.join(members.groupBy("id").agg(home_bucket), "id")
    member = _member_struct().withField("home", col("home"))
    is_probe = col("group") != col("largest")
    target_count = when(col("anchor"), col("anchors")).otherwise(col("size"))
    if sample_size is None:
        slices = num_slices(members.sparkSession, target_count)
        probe_slice = explode(sequence(lit(0), slices - 1))
        weight = lit(1)
    else:
        slices = ceil(target_count / sample_size)
        probe_slice = pmod(xxhash64("id", lit(sample_size)), slices)
        weight = slices
    target_slice = pmod(xxhash64("id"), slices).alias("slice")
    targets = members.select(
        "bucket", "anchor", target_slice, member.alias("b"), is_probe.alias("visits")
    )
    probes = (
        members.filter(is_probe)
        .withColumn("anchor", explode(array_distinct(array(lit(True), ~col("anchor")))))
        .withColumn("slice", probe_slice)
        .select("bucket", "anchor", "slice", member.alias("a"), weight.alias("weight"))
    )
    return (
        probes.join(targets.hint("merge"), ["bucket", "anchor", "slice"])
        .filter("a.group != b.group AND (a.id < b.id OR NOT visits)")
        .filter("coalesce(a.home != b.home OR a.home = bucket, true)")
    )
