"""Hand-written and generated test events. All users, IDs and URLs are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import ACTIONS
from clickmill.plans.layers import to_bronze, to_silver
from clickmill.tables import RAW_EVENTS
from tests.frames import make_df

# 2024-01-01 10:00:00 UTC.
TEN_AM = 1_704_103_200
MINUTE, HOUR, DAY = 60, 3_600, 86_400

LOADED_AT = datetime(2024, 4, 1)
PAGE = "https://a.example.com/x"


class Event(NamedTuple):
    """A raw event record. The defaults pass every validation rule."""

    user_id: str | None = "u1"
    platform: str | None = "web"
    event_date: int | None = TEN_AM
    action: str | None = "click"
    uri: str | None = PAGE
    event_id: str | None = "e1"
    file_index: int | None = 0
    generation_time: datetime | None = None
    source_filename: str = "/landing/a.json"


MORNING_EVENTS = [
    Event("u1", "web", TEN_AM + 300, "click", PAGE, "e1"),
    Event("u1", "web", TEN_AM + 600, "add_to_cart", PAGE, "e2"),
    # The last second of one 30-minute window and the first second of the next.
    Event("u1", "web", TEN_AM + 1799, "purchase", PAGE, "e3"),
    Event("u1", "web", TEN_AM + 1800, "purchase", PAGE, "e4"),
    Event("u1", "web", TEN_AM + 1860, "purchase", PAGE, "e5"),
    # A duplicate of the first event, from a later file and a different platform.
    Event("u1", "mobile", TEN_AM + 300, "click", PAGE, "e1", 1),
    Event("u2", None, TEN_AM + 300, "search", "no-host", "e6", 1),
    Event("u1", "mobile", TEN_AM + 360, "click", "http://a b/c", "e7", 1),
    # A reused event ID, at midnight.
    Event("u2", "web", TEN_AM + 14 * HOUR, "pageview", PAGE, "e1", 1),
    # Each of these fails one validation rule.
    Event(user_id=None, event_id="e8", file_index=1),
    Event("u3", action=None, event_id="e9", file_index=1),
    Event("u3", event_date=None, event_id="e10", file_index=1),
    Event("u3", action="Click", event_id="e11", file_index=1),
    Event("u3", event_id=None, file_index=1),
    Event("u3", action="scroll", uri=None, event_id="e12", file_index=1),
]


def utc_from_epoch(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def random_feed(seed: int, size: int = 300) -> list[Event]:
    """Generate unordered events for a few users around midnight, with conflicting duplicates."""
    rng = random.Random(seed)
    base_events = [
        Event(
            user_id=rng.choice(["shared", "shared", "u1", "U1", "", None]),
            event_date=TEN_AM
            + 10 * HOUR
            + 300 * rng.randrange(100)
            + rng.choice([-1, 0, 1]),
            action=rng.choice([*ACTIONS, "add_to_cart", "purchase", "Click"]),
            uri=rng.choice([PAGE, f"{PAGE}?q=1", f"{PAGE}/y", "a b", "", None]),
            event_id=rng.choice([f"e{i}", f"e{i}", "reused", "", None]),
        )
        for i in range(size * 2 // 3)
    ]
    return [
        rng.choice(base_events)._replace(
            platform=rng.choice(["web", "mobile", None]),
            file_index=rng.choice([0, 1, 2, None]),
        )
        for _ in range(size)
    ]


def raw(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return make_df(spark, RAW_EVENTS.schema, events)


def bronze(
    spark: SparkSession, events: Iterable[Event], loaded_at: datetime = LOADED_AT
) -> DataFrame:
    return to_bronze(raw(spark, events), loaded_at)


def silver(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return to_silver(bronze(spark, events))
