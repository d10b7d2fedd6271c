"""Layer transformations: raw to bronze checks required fields, and bronze to silver validates
and deduplicates events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    struct,
    timestamp_seconds,
    when,
)

from clickmill.functions.clock import is_valid_epoch, timestamp_literal, to_utc_date
from clickmill.functions.events import (
    ACTIONS,
    DEDUP_KEY,
    dedup_fingerprint,
    dedup_key,
    has_separator,
    row_hash,
    unhashed_dedup_key,
    parse_dedup_key_fields,
)
from clickmill.operators.expectations import Rule, all_pass, filter_valid_rows
from clickmill.operators.ordering import first_per_group
from clickmill.session import stage
from clickmill.tables import SILVER_EVENTS

BRONZE_RULES = (
    Rule("user_id_not_null", "user_id IS NOT NULL"),
    Rule("action_not_null", "action IS NOT NULL"),
    Rule("event_date_exists", "event_date IS NOT NULL"),
)

VALID_ACTION = Rule("valid_action", f"event_type IN {ACTIONS}")
SILVER_REQUIRED_FIELDS = (
    Rule("event_id_not_null", "event_id IS NOT NULL"),
    Rule("uri_not_null", "uri IS NOT NULL"),
)
SILVER_RULES = (VALID_ACTION, *SILVER_REQUIRED_FIELDS)

# Duplicates of an event may have different platforms, so the ordering must be deterministic.
DEDUP_ORDER_COLUMNS = (
    "ingestion_timestamp",
    "file_index",
    "source_filename",
    "platform",
)


@dataclass(frozen=True)
class TimeRange:
    """Range of valid event times in epoch seconds: `start` inclusive, `end` exclusive."""

    start: int
    end: int

    @property
    def rule(self) -> Rule:
        """An optional bronze rule that drops out-of-range events from incorrect device clocks."""
        return Rule(
            "event_date_in_range", f"event_date BETWEEN {self.start} AND {self.end - 1}"
        )


def with_audit_columns(
    raw: DataFrame, ingestion_time: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and load date, using `ingestion_time` or the current time."""
    loaded_at = (
        timestamp_literal(ingestion_time) if ingestion_time else current_timestamp()
    )
    timestamped = raw.withColumn("ingestion_timestamp", loaded_at)
    return timestamped.withColumn("load_date", to_utc_date("ingestion_timestamp"))


def to_bronze(
    raw: DataFrame,
    ingestion_time: datetime | None = None,
    rules: Sequence[Rule] = BRONZE_RULES,
) -> DataFrame:
    """Filter to valid records and add timestamps. Stateless, so it also supports streaming.

    Event times from incorrect device clocks are kept if they are representable as dates.
    """
    valid_records = with_audit_columns(
        filter_valid_rows(raw, rules).filter(is_valid_epoch("event_date")),
        ingestion_time,
    )
    return valid_records.withColumn("event_timestamp", timestamp_seconds("event_date"))


def as_events(bronze: DataFrame) -> DataFrame:
    """Add the silver columns to bronze rows without deduplicating or validating them."""
    return bronze.withColumns(
        {"event_type": col("action"), "event_date": to_utc_date("event_timestamp")}
    ).withColumn("row_hash", row_hash())


def dedup_order() -> list[Column]:
    """Return the sort order for duplicates. The first row is kept with all of its columns."""
    return [asc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep the first occurrence of each event: one row per `row_hash`."""
    return deduplicate_events(events).select(*events.columns)


def deduplicate_valid_events(
    bronze: DataFrame, only: Column | None = None
) -> DataFrame:
    """Return deduplicated events that pass the rules and `only`, with their `DEDUP_KEY` columns.

    Like `SILVER_RULES`, the `only` predicate must be limited to the five hashed fields. Duplicates
    then pass or fail together, so failing rows are dropped before the shuffle. The exception is a
    `|` separator in a field, which can make a failing row the first occurrence of a passing one.
    """
    return deduplicate_events(_get_dedup_candidates(bronze, only)).filter("is_wanted")


def to_silver(bronze: DataFrame, only: Column | None = None) -> DataFrame:
    """Return distinct valid events, filtered by `only` as in `deduplicate_valid_events`."""
    return deduplicate_valid_events(bronze, only).select(*SILVER_EVENTS.columns)


def to_silver_all_columns(bronze: DataFrame) -> DataFrame:
    """Variant of `to_silver` for callers that need every column. Deduplicates on the unhashed key.

    This keeps the incompressible hash out of the shuffle and both of its sorts.
    """
    key_columns = unhashed_dedup_key()
    parsed_fields = parse_dedup_key_fields()
    original_fields = col("barred")
    extra_columns = {
        **key_columns,
        "barred": when(has_separator(), struct(*parsed_fields)),
    }
    candidates = (
        _get_dedup_candidates(bronze).withColumns(extra_columns).drop(*parsed_fields)
    )
    restored_fields = {
        name: when(original_fields.isNull(), parsed_value).otherwise(
            original_fields[name]
        )
        for name, parsed_value in parsed_fields.items()
    }
    return (
        first_per_group(candidates, list(key_columns), dedup_order())
        .filter("is_wanted")
        .withColumns(restored_fields)
        .withColumn("row_hash", row_hash())
        .select(*SILVER_EVENTS.columns)
    )


def get_rejected_events(bronze: DataFrame) -> DataFrame:
    """Return deduplicated events that fail the silver rules, in the silver schema.

    An invalid row can have a valid duplicate only if a field contains the `|` separator. All
    other valid rows are excluded from the shuffle.
    """
    events = as_events(bronze).withColumn("fingerprint", dedup_fingerprint())
    is_valid = all_pass(SILVER_RULES).eqNullSafe(True)
    invalid = events.filter(~is_valid)
    ambiguous_fingerprints = stage(
        invalid.filter(has_separator()).select("fingerprint").distinct()
    )
    valid_matches = events.filter(is_valid).join(
        ambiguous_fingerprints, "fingerprint", "left_semi"
    )
    candidates = (
        invalid
        if ambiguous_fingerprints.isEmpty()
        else invalid.unionByName(valid_matches)
    )
    return (
        deduplicate_events(candidates).filter(~is_valid).select(*SILVER_EVENTS.columns)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the first occurrence of each event, valid or not, with its `DEDUP_KEY` columns."""
    deduplicated = first_per_group(
        events.withColumns(dedup_key()), DEDUP_KEY, dedup_order()
    )
    # Hash after deduplication so the hash is not shuffled and can be pruned when unused.
    return deduplicated.withColumn("row_hash", row_hash())


def _get_dedup_candidates(bronze: DataFrame, only: Column | None = None) -> DataFrame:
    """Return events flagged `is_wanted`, plus rows that could be their first occurrence."""
    predicate = (
        all_pass(SILVER_RULES) if only is None else all_pass(SILVER_RULES) & only
    )
    flagged = as_events(bronze).withColumn("is_wanted", predicate)
    return flagged.filter(col("is_wanted") | has_separator())
