"""Recommend the unvisited pages that each user is most likely to open next.

The model is a mixture: a user either returns to a site section in proportion to the pages they
have visited there, or follows site-wide behaviour. Both components choose pages by popularity. A
section is a URL's parent folder. The shorter a user's history, the more the global prior matters.

The score increases with popularity within a section, and across all of a user's unvisited sections.
The best pages are therefore always near the top of a few popularity rankings, so the exact top N
can be computed without a cross join of users and pages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickmill.functions.batches import parent_folder
from clickmill.functions.clock import timestamp_literal
from clickmill.functions.events import strip_query_and_fragment
from clickmill.operators.joins import broadcast_if_small, can_broadcast, null_safe_join
from clickmill.operators.ordering import number_rows, top_per_group
from clickmill.session import get_shuffle_partitions, stage

# Weight of the global popularity prior, as an equivalent number of pages visited by the user.
CROWD_WEIGHT = 30

RANKS_PER_ROW = 1_024

# In-memory overhead of a popularity ranking row, excluding its page and section strings.
BYTES_BESIDE_TEXT = 128


def recommend_pages(
    silver: DataFrame,
    train_before: date,
    count: int = 10,
    prior_weight: float = CROWD_WEIGHT,
) -> DataFrame:
    """Return each user's top `count` unvisited pages, based on events before `train_before`.

    For a given user, `score` is proportional to the model's probability.
    """
    training = silver.filter(col("event_timestamp") < timestamp_literal(train_before))
    visited = stage(
        training.select(
            "user_id", strip_query_and_fragment("uri").alias("page")
        ).distinct()
    )
    # Each page is ranked twice: within its section, and globally under a null section.
    ranking_keys = array(parent_folder(col("page")), lit(None))
    section_visits = visited.withColumn("section", explode(ranking_keys))

    pages = stage(
        section_visits.groupBy("section", "page").agg(F.count("*").alias("visitors"))
    )
    is_global = col("section").isNull()
    total_visits, ranking_bytes = pages.agg(
        F.sum(when(is_global, col("visitors"))),
        F.sum(2 * octet_length("page") + BYTES_BESIDE_TEXT),
    ).first()

    # Every user joins to the top global ranks, so salt those hot keys when the join needs a shuffle.
    num_partitions = (
        1
        if can_broadcast(ranking_bytes or 0)
        else get_shuffle_partitions(silver.sparkSession)
    )
    salts_for_rank = least(
        ceil(num_partitions * count / col("position")), lit(num_partitions)
    )
    num_salts = when(is_global, salts_for_rank).otherwise(1)
    rankings = _rank_by_popularity(pages).withColumn(
        "copy", explode(sequence(lit(1), num_salts))
    )
    candidate_ranks = _candidate_ranks(section_visits, count)
    candidates = null_safe_join(
        candidate_ranks.withColumn("copy", pmod(xxhash64("user_id"), num_salts) + 1),
        broadcast_if_small(rankings, ranking_bytes or 0),
        ["section", "position", "copy"],
    )
    section_weight = when(is_global, 0).otherwise(col("seen"))
    score = section_weight * col("share") + prior_weight * col("visitors") / (
        total_visits or 1
    )
    unvisited = (
        candidates.groupBy("user_id", "page")
        .agg(F.max(score).alias("score"))
        .join(visited, ["user_id", "page"], "left_anti")
    )
    top_pages = top_per_group(unvisited, ["user_id"], [desc("score"), "page"], count)
    return top_pages.select("user_id", "position", "page", "score")


def _rank_by_popularity(pages: DataFrame) -> DataFrame:
    """Add each page's rank (`position`) and `share` within its section, both by `visitors`."""
    totals = pages.groupBy("section").agg(F.sum("visitors").alias("total"))
    ranked = number_rows(pages, ["section"], [desc("visitors"), "page"])
    share = col("visitors") / col("total")
    return null_safe_join(ranked, totals, ["section"]).withColumn("share", share)


def _candidate_ranks(section_visits: DataFrame, count: int) -> DataFrame:
    """Return the ranks guaranteed to cover the top `count` unvisited pages per user and section.

    A crawler needs very many ranks, so they are repartitioned in blocks before exploding.
    """
    max_rank = col("seen") + count
    block_end = least(col("block") + RANKS_PER_ROW - 1, max_rank)
    return (
        section_visits.groupBy("user_id", "section")
        .agg(F.count("*").alias("seen"))
        .withColumn("block", explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW))))
        .repartition(
            get_shuffle_partitions(section_visits.sparkSession),
            "user_id",
            "section",
            "block",
        )
        .withColumn("position", explode(sequence("block", block_end)))
    )
