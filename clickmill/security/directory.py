"""Resolve direct and nested group memberships from the account directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickmill.operators.reachability import reachable_from, shortest_paths
from clickmill.security.policies import PRIVILEGED_GROUP, Reader


def reader_groups(members: DataFrame) -> DataFrame:
    """Return each reader's groups, with the shortest membership path length as `depth`.

    Group nesting is resolved first because there are far fewer groups than readers. Names are
    matched exactly, and a reader and a group with the same name are treated as distinct.
    """
    direct = _get_direct_memberships(members).withColumn("depth", lit(1))
    group_edges = _get_group_edges(members)
    inherited = direct.join(
        shortest_paths(group_edges), col("group_name") == col("source")
    ).select(
        "reader_name",
        col("target").alias("group_name"),
        (col("hops") + 1).alias("depth"),
    )
    return (
        direct.unionByName(inherited)
        .groupBy("reader_name", "group_name")
        .agg(F.min("depth").alias("depth"))
        .withColumn("grants_privilege", col("group_name") == PRIVILEGED_GROUP)
    )


def reader_privileges(members: DataFrame) -> DataFrame:
    """Return one row per known reader with a `privileged` flag."""
    root_group = members.sparkSession.range(1).select(
        lit(PRIVILEGED_GROUP).alias("node")
    )
    reversed_edges = _get_group_edges(members).selectExpr(
        "target AS source", "source AS target"
    )
    return (
        _get_direct_memberships(members)
        .join(
            reachable_from(root_group, reversed_edges),
            col("group_name") == col("node"),
            "left",
        )
        .groupBy("reader_name")
        .agg((count("node") > 0).alias("privileged"))
    )


def look_up_reader(members: DataFrame, login: str, today: date | None = None) -> Reader:
    """Resolve a login to a `Reader` for policy evaluation. Unknown logins have no groups."""
    direct_groups = _get_direct_memberships(members).filter(col("reader_name") == login)
    groups = reachable_from(
        direct_groups.selectExpr("group_name AS node"), _get_group_edges(members)
    )
    return Reader(tuple(sorted(name for (name,) in groups.collect())), today)


def _get_direct_memberships(members: DataFrame) -> DataFrame:
    readers = members.filter(col("member_kind") == "reader")
    return readers.selectExpr("member_name AS reader_name", "group_name")


def _get_group_edges(members: DataFrame) -> DataFrame:
    """Return directed edges from each group to its parent groups."""
    groups = members.filter(col("member_kind") == "group")
    return groups.selectExpr("member_name AS source", "group_name AS target")
