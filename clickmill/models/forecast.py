"""Forecast next week's event counts per action from a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, floor, lit, when

from clickmill.functions.events import ACTIONS


def forecast_next_week(daily_df: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Fit on `weeks` full weeks of daily counts and return the next week's forecast and actuals.

    The model is least squares with one intercept per weekday and a shared slope. Over full weeks
    it has a closed-form solution: each weekday's mean, extrapolated along that slope. Days without
    events count as 0.
    """
    if weeks < 2:
        raise ValueError("A trend needs at least two weeks")
    day = col("day")
    event_count = col("event_count")
    observed_df = daily_df.select(
        "event_type",
        datediff("event_date", lit(start_date)).alias("day"),
        "event_count",
    ).filter(day.between(0, 7 * weeks + 6))
    # Pad with zero counts so that every action and weekday has a row, without changing the sums.
    padding_df = (
        daily_df.sparkSession.range(7, numPartitions=1)
        .select(explode(lit(list(ACTIONS))).alias("event_type"), col("id").alias("day"))
        .withColumn("event_count", lit(0))
    )

    training_count = when(day < 7 * weeks, event_count).otherwise(0)
    centered_day = 7 * (floor(day / 7) - (weeks - 1) / 2)
    weekday_stats_df = (
        observed_df.unionByName(padding_df)
        .groupBy("event_type", (day % 7).cast("int").alias("weekday"))
        .agg(
            (F.sum(training_count) / weeks).alias("mean"),
            F.sum(training_count * centered_day).alias("moment"),
            F.sum(event_count - training_count).alias("actual_count"),
        )
    )
    sum_of_squares = 7 * sum(
        (7 * (week - (weeks - 1) / 2)) ** 2 for week in range(weeks)
    )
    slope = F.sum("moment").over(Window.partitionBy("event_type")) / sum_of_squares
    return weekday_stats_df.select(
        "event_type",
        date_add(lit(start_date), col("weekday") + 7 * weeks).alias("event_date"),
        (col("mean") + slope * 7 * (weeks + 1) / 2).alias("forecast_count"),
        slope.alias("daily_growth"),
        "actual_count",
    )
