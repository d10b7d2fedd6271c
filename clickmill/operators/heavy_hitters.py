"""Find the most frequent values of a column without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, posexplode, xxhash64

STAGES = 3
COUNTERS_PER_HEAVY_VALUE = 32


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values found in at least 1/`one_in` of non-null rows, with `row_count` and `total_rows`.

    Uses the multistage filter of Estan and Varghese (2002). The first pass hashes rows into a few
    fixed-size counter arrays. A value can be a heavy hitter only if all its counters reach the
    threshold, and the second pass counts only those candidates. There are no false negatives, and
    the counts are exact.
    """
    values = df.select(column).dropna()

    def get_counter_index(stage: int) -> Column:
        return pmod(
            xxhash64(lit(stage), column), lit(one_in * COUNTERS_PER_HEAVY_VALUE)
        )

    # At most `one_in` counters per stage can reach the threshold, which bounds the collect.
    heavy_counters = (
        values.select(
            posexplode(array(*map(get_counter_index, range(STAGES)))).alias(
                "stage", "counter"
            )
        )
        .groupBy("stage", "counter")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("stage")))
        .filter(col("count") * one_in >= col("total"))
        .collect()
    )
    total_rows = heavy_counters[0].total if heavy_counters else 0

    for stage in range(STAGES):
        heavy_indices = [row.counter for row in heavy_counters if row.stage == stage]
        values = values.filter(get_counter_index(stage).isin(heavy_indices))
    return (
        values.groupBy(column)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") * one_in >= total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
