"""Identity resolution: link user ids that belong to the same visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from clickmill.operators.joins import null_safe_join
from clickmill.operators.pruning import flag_candidate_duplicates
from clickmill.operators.reachability import connected_components
from clickmill.session import stage


def linked_users(silver: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared event ids.

    A retry after sign-in keeps its event id but changes the user id, which links the two users.
    Each group is identified by its smallest user id. Empty ids never create links.
    """
    events = stage(silver.select("event_id", "user_id"))
    events_with_ids = events.filter((col("event_id") != "") & (col("user_id") != ""))
    candidates = flag_candidate_duplicates(events_with_ids, col("event_id")).filter(
        "may_repeat"
    )
    # Linking each user to the event's smallest user id gives the same components as all pairs.
    link_targets = (
        candidates.groupBy("event_id")
        .agg(F.min("user_id").alias("target"), F.max("user_id").alias("last_sender"))
        .filter(col("target") != col("last_sender"))
    )
    edges = null_safe_join(candidates, link_targets, ["event_id"])
    components = connected_components(
        edges.select(col("user_id").alias("source"), "target")
    )

    users = (
        events.groupBy("user_id")
        .count()
        .join(components, col("user_id") == col("node"), "left")
        .select("user_id", coalesce("component", "user_id").alias("group_id"), "count")
    )
    groups = users.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("count").alias("group_events")
    )
    return null_safe_join(users.drop("count"), groups, ["group_id"])
