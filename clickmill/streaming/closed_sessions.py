"""Emit each session once, soon after it closes, for consumers that cannot handle updates.

The stream's only state is the feed clock: the maximum event time validated against server time.
Each micro-batch stores its events with any rejection reason, advances the clock, and aggregates
the 30-minute windows that have closed. Unlike with Spark's watermark, a single fast device clock
cannot close every user's sessions, and late rows are never silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickmill.functions.clock import MIN_EPOCH_SECONDS, SESSION_SECONDS, window_start
from clickmill.operators.expectations import filter_valid_rows
from clickmill.plans import gold
from clickmill.plans.layers import SILVER_RULES, as_events, deduplicate, to_bronze
from clickmill.sources.deliveries import DeliveryTable
from clickmill.sources.warehouse import TableSpec, Warehouse, stream_files
from clickmill.streaming.micro_batches import for_each_micro_batch
from clickmill.tables import RAW_EVENTS, SILVER_EVENTS, USER_SESSIONS

SCREENED_EVENTS = TableSpec(
    name="screened_events",
    columns={
        **SILVER_EVENTS.columns,
        "generation_time": "timestamp",
        "set_aside_as": "string",
    },
    comment="Valid events as delivered, and why any was kept out of the closed sessions",
    quality="silver",
)

FEED_CLOCK = TableSpec(
    name="screened_events_clock",
    columns={"newest_second": "bigint", "oldest_open_batch": "bigint"},
    comment="After each micro-batch, the feed clock and the first one with events of open sessions",
    quality="silver",
)

CLOSED_SESSIONS = TableSpec(
    name="gold_closed_sessions",
    columns=USER_SESSIONS.columns,
    comment="Sessions of the events that arrived in time, each written once and never revised",
    quality="gold",
    key=USER_SESSIONS.key,
)


@dataclass(frozen=True)
class WatermarkConfig:
    """Allowed lateness after a session ends and maximum forward clock skew, in seconds."""

    lateness: int = 3_600
    clock_error: int = 300

    def is_open(self, feed_clock: int | None) -> Column:
        """Return a predicate for events in open sessions, assuming an arrival-ordered feed."""
        if feed_clock is None:
            return lit(True)
        watermark = max(
            feed_clock - self.lateness - self.clock_error, MIN_EPOCH_SECONDS
        )
        first_open_window = timestamp_seconds(
            lit(watermark - watermark % SESSION_SECONDS)
        )
        return col("event_timestamp") >= first_open_window


def close_sessions(
    warehouse: Warehouse,
    raw_folder: str,
    clock: datetime | None = None,
    config: WatermarkConfig = WatermarkConfig(),
    bytes_per_batch: int | None = None,
) -> None:
    """Validate events from a raw table's unprocessed files and append newly closed sessions.

    Regardless of backlog size, each micro-batch processes only `bytes_per_batch` of those files
    plus the events of sessions that were still open when it started.
    """
    screened_table, clock_table, sessions_table = (
        DeliveryTable(warehouse, spec)
        for spec in (SCREENED_EVENTS, FEED_CLOCK, CLOSED_SESSIONS)
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        prev_clock, oldest_open_batch = (
            clock_table.read_delivery(batch_id - 1).first() if batch_id else (None, 0)
        )
        flagged_df, new_clock = _flag_out_of_range_events(events, prev_clock, config)
        screened_table.append(flagged_df, batch_id)
        accepted_df = screened_table.history(after=oldest_open_batch - 1).filter(
            "set_aside_as IS NULL"
        )
        closing_df = accepted_df.filter(
            config.is_open(prev_clock) & ~config.is_open(new_clock)
        )
        sessions_table.append(gold.user_sessions(deduplicate(closing_df)), batch_id)
        state_df = accepted_df.filter(config.is_open(new_clock)).agg(
            lit(new_clock).alias("newest_second"),
            coalesce(F.min("delivery_id"), lit(batch_id + 1)).alias(
                "oldest_open_batch"
            ),
        )
        clock_table.append(state_df, batch_id)

    raw_df = stream_files(
        warehouse.spark, raw_folder, RAW_EVENTS.schema, bytes_per_batch
    )
    valid_df = filter_valid_rows(as_events(to_bronze(raw_df, clock)), SILVER_RULES)
    for_each_micro_batch(warehouse, SCREENED_EVENTS.name, valid_df, process_batch)


def _flag_out_of_range_events(
    events: DataFrame, prev_clock: int | None, config: WatermarkConfig
) -> tuple[DataFrame, int | None]:
    """Return the events with any rejection reason in `set_aside_as`, and the updated feed clock.

    A missing arrival time is imputed by clamping the event time to the range the feed clock covers
    in this micro-batch. Such records never advance the clock.
    """
    event_time = unix_seconds("event_timestamp")
    session_end = unix_seconds(window_start("event_timestamp")) + SESSION_SECONDS

    def get_rejection_reason(arrival: Column) -> Column:
        return (
            when(arrival.isNull(), "unknown_arrival")
            .when(event_time > arrival + config.clock_error, "clock_ahead")
            .when(arrival >= session_end + config.lateness, "too_late")
            .when(~config.is_open(prev_clock), "session_closed")
        )

    arrival_timestamp = least("generation_time", "ingestion_timestamp")
    arrival = when(col("generation_time").isNotNull(), unix_seconds(arrival_timestamp))
    on_time_df = events.filter(get_rejection_reason(arrival).isNull())
    min_event_time, max_event_time = on_time_df.agg(
        F.min(event_time), F.max(event_time)
    ).first()
    start = min_event_time if prev_clock is None else prev_clock
    new_clock = start if max_event_time is None else max(start, max_event_time)
    if new_clock is not None:
        arrival = coalesce(
            arrival, least(greatest(event_time, lit(start)), lit(new_clock))
        )
    return events.withColumn("set_aside_as", get_rejection_reason(arrival)), new_clock
