"""Join helpers: size-based broadcast hints, null-safe joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    last,
    max_by,
    struct,
    unix_seconds,
    when,
)

from clickmill.functions.clock import DAY_SECONDS

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def can_broadcast(size_bytes: int) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size of `df` allows it, otherwise a sort-merge join.

    Intended for joins with exploded rows, where Spark's size estimate ignores the explode.
    """
    return df.hint("broadcast" if can_broadcast(size_bytes) else "merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other.

    Also use this to join rows back to their group's aggregates. A plain join would reuse the
    aggregate's partitioning, which prevents Spark from splitting a hot key's skewed partition.
    """
    right_names = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_names.items()
    )
    joined = left.join(right.withColumnsRenamed(right_names), expr(condition), how)
    return joined.drop(*right_names.values())


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    slice_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Left-join each row to the latest right row in its group at or before its timestamp.

    With `forward`, match the earliest row at or after it. `right` must have at most one row per
    group and second, and share only the `by` columns with `left`.

    To avoid a range join or sorting an entire group, rows are matched within time slices. Unmatched
    rows fall back to a right row forward-filled from earlier slices, computed once per slice.
    """

    def to_timeline(df: DataFrame, time_column: str, side: str) -> DataFrame:
        second = unix_seconds(time_column) * (-1 if forward else 1)
        return df.select(
            *by,
            second.alias("_second"),
            floor(second / slice_seconds).alias("_slice"),
            struct(*(name for name in df.columns if name not in by)).alias(side),
        )

    left_timeline = to_timeline(left, left_time, "_left")
    right_timeline = to_timeline(
        right.filter(col(right_time).isNotNull()), right_time, "_right"
    )
    timeline = left_timeline.unionByName(right_timeline, allowMissingColumns=True)
    is_right = col("_right").isNotNull()

    slice_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy("_second", is_right.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "_near", last("_right", ignorenulls=True).over(slice_window)
    )

    prior_slices = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_matches = (
        timeline.groupBy(*by, "_slice")
        .agg(max_by("_right", when(is_right, col("_second"))).alias("_last"))
        .select(
            *by,
            "_slice",
            last("_last", ignorenulls=True).over(prior_slices).alias("_far"),
        )
    )

    return (
        null_safe_join(matched.filter(~is_right), fallback_matches, [*by, "_slice"])
        .withColumn("_match", coalesce("_near", "_far"))
        .select(*by, "_left.*", "_match.*")
    )
