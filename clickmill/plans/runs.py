"""Reconcile daily job runs against their output tables to detect data loss and duplicate loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from clickmill.functions.clock import to_utc_date
from clickmill.operators.changes import count_retained_rows
from clickmill.plans.layers import as_events
from clickmill.tables import BRONZE_EVENTS, DAILY_ACTIONS, SILVER_EVENTS, USER_SESSIONS


def ingest_log(snapshots: Sequence[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count the files and rows added per run, given (raw, bronze) snapshots taken after each."""
    snapshot_counts = []
    for run_number, (raw, bronze) in enumerate(snapshots, start=1):
        rows = raw.select("source_filename").union(bronze.select(lit(None)))
        snapshot_counts.append(
            rows.agg(
                lit(run_number).alias("state"),
                count_distinct("source_filename").alias("files"),
                count("source_filename").alias("raw"),
                count_if(col("source_filename").isNull()).alias("bronze"),
            )
        )
    # Each snapshot is the final state of one run and the initial state of the next.
    is_run_end = col("state") == col("run_no")

    def compute_delta(column: str) -> Column:
        return F.sum(when(is_run_end, col(column)).otherwise(-col(column)))

    return (
        reduce(DataFrame.union, snapshot_counts)
        .withColumn("run_no", explode(array("state", col("state") + 1)))
        .filter(col("run_no") <= len(snapshots))
        .groupBy("run_no")
        .agg(
            compute_delta("files").alias("files_loaded"),
            compute_delta("raw").alias("raw_rows_added"),
            compute_delta("bronze").alias("bronze_rows_added"),
            max_by("raw", "state").alias("raw_rows_total"),
            max_by("bronze", "state").alias("bronze_rows_total"),
        )
    )


def compare_states(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count before and after a run, and the number of rows retained."""

    def compare_table(name: str) -> DataFrame:
        columns = before[name].columns
        key_column = "source_filename" if "source_filename" in columns else columns[0]
        counts = count_retained_rows(before[name], after[name], key_column)
        return counts.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(compare_table, before))


def with_bronze_row_counts(daily: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the matching bronze row count to each daily row to expose duplicate file loads."""
    counts = (
        as_events(bronze)
        .groupBy(*DAILY_ACTIONS.key)
        .agg(count("*").alias("bronze_rows"))
    )
    return daily.join(counts, list(DAILY_ACTIONS.key), "left").fillna(
        {"bronze_rows": 0}
    )


def rows_per_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and events in the bronze, silver and gold tables by load date and event date."""
    load_date, one = col("load_date"), lit(1)
    null_date = lit(None).cast("date")
    event_count = col("event_count")
    projections = {
        BRONZE_EVENTS.name: (load_date, to_utc_date("event_timestamp"), one),
        SILVER_EVENTS.name: (load_date, col("event_date"), one),
        USER_SESSIONS.name: (null_date, to_utc_date("session_start"), event_count),
        DAILY_ACTIONS.name: (null_date, col("event_date"), event_count),
    }
    dfs = (
        tables[name].select(lit(name), *columns)
        for name, columns in projections.items()
    )
    return (
        reduce(DataFrame.union, dfs)
        .toDF("table_name", "load_date", "event_date", "events")
        .groupBy("table_name", "load_date", "event_date")
        .agg(count("*").alias("row_count"), F.sum("events").alias("event_count"))
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, underlying event count and earliest load date."""

    def summarize_table(name: str) -> DataFrame:
        columns = tables[name].columns
        event_count = col("event_count") if "event_count" in columns else lit(1)
        load_date = (
            col("load_date") if "load_date" in columns else lit(None).cast("date")
        )
        return tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(event_count), lit(0)).alias("event_count"),
            F.min(load_date).alias("first_load_date"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables))
