"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, shiftright, when

from clickmill.operators.joins import null_safe_join

BUCKET_BITS = 16


def exact_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column for each of `percentiles`.

    Each result is the value at rank ceil(n * percent / 100). `histogram` holds the frequency
    (`weight`) of each integer `value` in a group. Cumulative bucket totals locate the bucket
    containing each rank, and only that bucket is sorted.
    """
    bucket = shiftright(value, BUCKET_BITS).alias("bucket")
    bucketed = histogram.select(*by, value, weight, bucket)
    group_window = Window.partitionBy(*by)
    percent_array = array(
        *(lit(percent) for percent in sorted(set(percentiles.values())))
    )
    target_buckets = (
        bucketed.groupBy(*by, "bucket")
        .agg(F.sum(weight).alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("bucket")) - col("size")
        )
        .withColumn("percent", explode(percent_array))
        .withColumn("position", expr("(total * percent + 99) DIV 100 - below"))
        .filter(col("position").between(1, col("size")))
        .select(*by, "bucket", "percent", "position")
    )
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*by, "percent").orderBy(value)
    )
    return (
        null_safe_join(bucketed, target_buckets, [*by, "bucket"])
        .withColumn("reached", cumulative_weight)
        .filter(col("reached") >= col("position"))
        .groupBy(*by)
        .agg(
            *(
                F.min(when(col("percent") == percent, col(value))).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
