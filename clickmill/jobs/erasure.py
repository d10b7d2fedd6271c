"""Process erasure requests by migrating the daily job's tables without the requesting users.

User data also exists in old versions, compacted deliveries, change feeds and auxiliary tables.
None of these are migrated, so erasure is easy to verify: the data is gone once the owner deletes
the old directory. The landing zone belongs to the upstream producer and is left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickmill.jobs.daily import DailyJob
from clickmill.session import run_concurrently
from clickmill.sources import files


def migrate_without_users(
    job: DailyJob, requests: DataFrame, location: str
) -> DailyJob:
    """Rebuild all five tables at a new `location`, excluding every `user_id` in `requests`.

    The tables keep their names, and the returned job resumes at the new location. It never loads
    a file twice and excludes erased users even on a full refresh. Its rule log and change feed
    are reset.

    No data is deleted from the old location, so an interrupted erasure can be retried with
    another new `location`. The partial output contains no erased rows.
    """
    spark = job.warehouse.spark
    is_under_root = f"{files.qualify_path(spark, location)}/".startswith(
        f"{job.warehouse.root}/"
    )
    if is_under_root or files.glob(spark, f"{location}/*"):
        raise ValueError(
            f"{location} must be an empty folder outside {job.warehouse.root}"
        )

    # An interrupted run may have left raw rows that are not yet loaded into bronze.
    job.load_bronze()
    raw = job.raw.read()
    new_job = DailyJob(spark, replace(job.settings, location=location))
    run_concurrently(
        spark,
        lambda: new_job.erased_users.store(requests, job.erased_users),
        lambda: new_job.carried_files.store(raw, job.carried_files),
    )
    new_job.start_from(*map(new_job.erased_users.remove_from, (raw, job.bronze.read())))
    return new_job


def compute_erasure_stats(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Count `rows`, `users`, `events`, `requested_users` and `requested_rows` for each table.

    The last two are null for aggregate tables without a `user_id` column.
    """
    requested_users = requests.select(
        "user_id", lit(True).alias("is_requested")
    ).distinct()
    table_stats = (
        _compute_table_stats(df, requested_users).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_stats
    )


def erasure_report(stats_before: DataFrame, stats_after: DataFrame) -> DataFrame:
    """Compare each table's `compute_erasure_stats` results before and after an erasure."""
    return stats_before.join(stats_after, "table_name").select(
        "table_name",
        stats_before["rows"].alias("rows_before"),
        stats_after["rows"].alias("rows_after"),
        stats_before["requested_users"].alias("users_erased"),
        stats_after["requested_rows"].alias("rows_left"),
        stats_after["users"].alias("users_after"),
        stats_after["events"].alias("events_after"),
    )


def _compute_table_stats(df: DataFrame, requested_users: DataFrame) -> DataFrame:
    event_count = col("event_count") if "event_count" in df.columns else lit(1)
    agg_exprs = (count("*").alias("rows"), F.sum(event_count).alias("events"))
    if "user_id" not in df.columns:
        return df.agg(*agg_exprs, F.sum("unique_users").alias("users")).fillna(0)
    user_stats = (
        df.groupBy("user_id").agg(*agg_exprs).join(requested_users, "user_id", "left")
    )
    return user_stats.agg(
        F.sum("rows").alias("rows"),
        F.sum("events").alias("events"),
        count("user_id").alias("users"),
        count("is_requested").alias("requested_users"),
        F.sum(when(col("is_requested"), col("rows"))).alias("requested_rows"),
    ).fillna(0)
