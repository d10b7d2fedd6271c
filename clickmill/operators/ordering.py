"""Per-group ranking and ordering operators that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from clickmill.operators.joins import null_safe_join
from clickmill.session import get_shuffle_partitions, stage

Columns = Sequence[Column | str]

# A single task can sort a group below this size in a fraction of a second.
LEAST_LARGE_GROUP = 20_000

ROWS_PER_BLOCK = 2_048


def top_per_group(df: DataFrame, by: Columns, order: Columns, count: int) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based `position`.

    Spark turns the filter into a limit on both sides of the shuffle, so every task sends at most
    `count` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {count}")


def first_per_group(df: DataFrame, by: Columns, order: Columns) -> DataFrame:
    """Return the first row of each group by `order`, as a deterministic `dropDuplicates`."""
    return top_per_group(df, by, order, 1).drop("position")


def has_large_groups(
    df: DataFrame, by: Columns, least_rows: int = LEAST_LARGE_GROUP
) -> bool:
    """Return whether any group has at least `least_rows` rows and exceeds the mean partition size."""
    group_size = col("count")
    max_size = F.max(group_size)
    mean_partition_size = F.sum(group_size) / get_shuffle_partitions(df.sparkSession)
    is_skewed = (max_size >= least_rows) & (max_size > mean_partition_size)
    return bool(df.groupBy(*by).count().agg(is_skewed).first()[0])


def with_next(
    df: DataFrame,
    by: Sequence[str],
    order: Columns,
    value_columns: Sequence[str],
    large_groups: bool = True,
) -> DataFrame:
    """Pair each row with the next row in its group.

    Returns `by`, `value_columns`, the struct `next` with the next row's values (null at the end of
    a group) and `is_first`. If `large_groups` is false, this uses a plain window. Otherwise, rows
    are numbered globally and split into equal blocks, each padded with one row on either side.
    """
    next_values = lead(struct(*value_columns))
    if not large_groups:
        group_window = Window.partitionBy(*by).orderBy(*order)
        window_columns = {
            "next": next_values.over(group_window),
            "is_first": row_number().over(group_window) == 1,
        }
        return df.withColumns(window_columns).select(
            *by, *value_columns, *window_columns
        )

    def get_block_id(offset: int) -> Column:
        return expr(f"(position + {offset}) DIV {ROWS_PER_BLOCK}")

    group_key = struct(*by)
    block_window = Window.partitionBy("_block").orderBy("position")
    window_columns = {
        "next": when(
            lead(group_key).over(block_window) == group_key,
            next_values.over(block_window),
        ),
        "is_first": ~lag(group_key).over(block_window).eqNullSafe(group_key),
    }
    return (
        number_rows(df, [], [*by, *order], keep=[*by, *value_columns])
        .withColumn("_block", explode(sequence(get_block_id(-1), get_block_id(1))))
        .withColumns(window_columns)
        .filter(col("_block") == get_block_id(0))
        .select(*by, *value_columns, *window_columns)
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Columns, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a 1-based row number, `position`, within each group, or globally if `by` is empty.

    Range partitioning spreads a large group over many tasks. Rows are numbered per partition, then
    offset using the partition sizes. The partitioned rows are materialised because range boundaries
    are sampled. `keep` selects the columns to materialise and return, and must include `by`.
    """
    keep = keep or df.columns
    id_columns = (
        spark_partition_id().alias("_share"),
        monotonically_increasing_id().alias("_row"),
    )
    partitioned = stage(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .select(*keep, *id_columns)
    )
    running_window = Window.partitionBy(*by).orderBy("_share")
    offsets = (
        partitioned.groupBy(*by, "_share")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last"))
        .select(
            *by,
            "_share",
            (F.sum("size").over(running_window) - col("last")).alias("_offset"),
        )
    )
    if not by:
        # Safe to broadcast: there is at most one offset per partition.
        offsets = broadcast(offsets)
    return null_safe_join(partitioned, offsets, [*by, "_share"]).select(
        *keep, (col("_row") + col("_offset")).alias("position")
    )


def missing_ranges(df: DataFrame, by: Sequence[str], number: str) -> DataFrame:
    """Return the gaps in each group's integer sequence, from `gap_start` to `gap_end` inclusive."""
    numbers = df.select(*by, number).distinct()
    pairs = with_next(numbers, by, [number], [number], has_large_groups(df, by))
    return pairs.filter(col("next")[number] - col(number) > 1).select(
        *by,
        (col(number) + 1).alias("gap_start"),
        (col("next")[number] - 1).alias("gap_end"),
    )
