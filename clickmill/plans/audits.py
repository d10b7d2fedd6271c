"""Event feed audits: which rows validation and deduplication remove, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from clickmill.functions.clock import SESSION_SECONDS, seconds_between, to_utc_date
from clickmill.functions.events import dedup_fingerprint, has_separator
from clickmill.operators.expectations import count_rule_results, failed_rule_names
from clickmill.operators.pruning import flag_candidate_duplicates
from clickmill.operators.quantiles import exact_percentiles
from clickmill.plans.layers import (
    BRONZE_RULES,
    SILVER_RULES,
    TimeRange,
    as_events,
    deduplicate,
    to_silver,
)
from clickmill.session import stage


def expectation_metrics(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count passed and failed rows per layer and rule. Silver rules run after deduplication."""
    layers = {
        "bronze": count_rule_results(raw, BRONZE_RULES),
        "silver": count_rule_results(deduplicate(as_events(bronze)), SILVER_RULES),
    }
    return _union_by_name(
        *(df.select(lit(name).alias("layer"), "*") for name, df in layers.items())
    )


def with_validation_result(raw: DataFrame) -> DataFrame:
    """Add the first `layer` that would drop each row and its `failed_rules`; null if none would."""
    bronze_failures = failed_rule_names(BRONZE_RULES)
    silver_failures = failed_rule_names(SILVER_RULES)
    layer = when(bronze_failures.isNotNull(), "bronze").when(
        silver_failures.isNotNull(), "silver"
    )
    return raw.withColumn("event_type", col("action")).select(
        *raw.columns,
        layer.alias("layer"),
        coalesce(bronze_failures, silver_failures).alias("failed_rules"),
    )


def find_invalid_timestamps(raw: DataFrame, valid_range: TimeRange) -> DataFrame:
    """Return rows with an event time outside `valid_range`, along with the likely `reason`."""
    epoch_seconds = col("event_date")
    is_milliseconds = expr("event_date DIV 1000").between(
        valid_range.start, valid_range.end - 1
    )
    reason = (
        when(epoch_seconds < valid_range.start, "too_early")
        .when(is_milliseconds, "milliseconds")
        .otherwise("too_late")
    )
    return raw.filter(~expr(valid_range.rule.predicate)).select(
        "event_id", "user_id", "event_date", "source_filename", reason.alias("reason")
    )


def file_lineage(raw: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each source file's row count per layer and its event time range in bronze."""
    layers = {"raw_rows": raw, "bronze_rows": bronze, "silver_rows": silver}
    timestamp_columns = {"bronze_rows": ["event_timestamp"]}
    combined = _union_by_name(
        *(
            layer.select(
                "source_filename",
                lit(True).alias(name),
                *timestamp_columns.get(name, []),
            )
            for name, layer in layers.items()
        )
    )
    return combined.groupBy("source_filename").agg(
        *(count(name).alias(name) for name in layers),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, sessions: DataFrame, daily: DataFrame
) -> DataFrame:
    """Reconcile daily counts against bronze. `balanced` is false if events are missing or extra.

    Each count is read from its own table, so a stale or corrupt table shows up as a mismatch.
    """
    one = lit(1)
    rejected_flag = failed_rule_names(SILVER_RULES).isNotNull().cast("int")

    def select_metrics(
        df: DataFrame, event_date: Column, **metrics: Column
    ) -> DataFrame:
        metric_columns = (value.alias(name) for name, value in metrics.items())
        return df.select(event_date.alias("event_date"), *metric_columns)

    event_date = col("event_date")
    event_count = col("event_count")
    combined = _union_by_name(
        select_metrics(bronze, to_utc_date("event_timestamp"), bronze_rows=one),
        select_metrics(
            deduplicate(as_events(bronze)),
            event_date,
            distinct_rows=one,
            rejected_rows=rejected_flag,
        ),
        select_metrics(silver, event_date, silver_rows=one),
        select_metrics(
            sessions, to_utc_date("session_start"), session_events=event_count
        ),
        select_metrics(daily, event_date, daily_events=event_count),
    )
    totals = combined.groupBy("event_date").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns[1:])
    )
    return totals.selectExpr(
        "event_date",
        "bronze_rows",
        "bronze_rows - distinct_rows AS duplicate_rows",
        "rejected_rows",
        "silver_rows",
        "session_events",
        "daily_events",
        "distinct_rows = rejected_rows + silver_rows AND session_events = silver_rows "
        "AND daily_events = silver_rows AS balanced",
    )


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Find events delivered more than once and flag those with conflicting platforms."""
    # Wrap the platform in a struct so that null counts as a distinct value.
    platform_count = count_distinct(struct("platform"))
    return (
        flag_candidate_duplicates(as_events(bronze), dedup_fingerprint())
        .filter("may_repeat")
        .groupBy("row_hash")
        .agg(
            count("*").alias("copies"),
            count_distinct("source_filename").alias("file_count"),
            platform_count.alias("platform_count"),
            (platform_count > 1).alias("platform_conflict"),
            F.min("generation_time").alias("first_delivered"),
            F.max("generation_time").alias("last_delivered"),
        )
        .filter("copies > 1")
    )


def reused_event_ids(bronze: DataFrame) -> DataFrame:
    """Find event ids shared by distinct silver events and report which fields differ.

    Only rows with a repeated id are deduplicated, along with those that could share their hash.
    """
    flagged = flag_candidate_duplicates(as_events(bronze), col("event_id"))
    candidates = flagged.filter(col("may_repeat") | has_separator())
    return (
        to_silver(candidates)
        .groupBy("event_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("event_timestamp").alias("time_count"),
            count_distinct("event_type").alias("action_count"),
            count_distinct("uri").alias("uri_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        .filter("event_count > 1")
    )


def arrival_lateness(bronze: DataFrame, late_after: int = SESSION_SECONDS) -> DataFrame:
    """Summarize arrival delay in seconds and count earlier dates affected, per delivery date."""
    delivery_date = col("delivery_date")
    delay = col("delay")
    row_count = col("count")
    histogram = stage(
        bronze.filter(col("generation_time").isNotNull())
        .groupBy(
            to_utc_date("generation_time").alias("delivery_date"),
            to_utc_date("event_timestamp").alias("event_day"),
            seconds_between("event_timestamp", "generation_time").alias("delay"),
        )
        .count()
    )
    earlier_day = when(col("event_day") < delivery_date, col("event_day"))
    counts = histogram.groupBy("delivery_date").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(delay < 0, row_count).otherwise(0)).alias("early_rows"),
        F.sum(when(delay > late_after, row_count).otherwise(0)).alias("late_rows"),
        count_distinct(earlier_day).alias("earlier_days"),
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    delays = exact_percentiles(
        histogram, ["delivery_date"], "delay", "count", percentiles
    )
    return counts.join(delays, "delivery_date")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
