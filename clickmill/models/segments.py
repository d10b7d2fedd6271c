"""Cluster users by their mix of actions to distinguish browsers, searchers and buyers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_if,
    expr,
    lit,
)

from clickmill.functions.events import ACTIONS, is_action
from clickmill.session import run_concurrently, stage


def user_segments(silver: DataFrame, segments: int = 4, starts: int = 3) -> DataFrame:
    """Return each user's action shares and k-means `segment`, weighting all users equally.

    A single initialisation may waste clusters on a few single-event users, so the lowest-cost
    model of `starts` runs is used.
    """
    shares = {
        f"{action}_share": count_if(is_action(action)) / count("*")
        for action in ACTIONS
    }
    users = stage(
        silver.groupBy("user_id").agg(
            count("*").alias("event_count"),
            *(share.alias(name) for name, share in shares.items()),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    training = users.withColumn("features", array_to_vector(array(*shares)))
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=segments, tol=2e-3, solver="row", seed=seed) for seed in range(starts)
    )
    models = run_concurrently(
        users.sparkSession, *(partial(kmeans.fit, training) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    distances = array(
        *(_squared_distance(shares, centre) for centre in best_model.clusterCenters())
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_cluster.cast("int"))


def _squared_distance(columns: Iterable[str], centre: Iterable[float]) -> Column:
    return expr(
        " + ".join(f"pow({name} - {value}D, 2)" for name, value in zip(columns, centre))
    )
