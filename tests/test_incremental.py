"""Incrementally updated tables must match a full rebuild from all events."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from clickmill.jobs import incremental
from clickmill.jobs.silver_log import Delivery, SilverLog, UnorderedSilverLog
from clickmill.operators.changes import as_inserts, diff
from clickmill.plans import conversion, engagement, gold
from clickmill.plans.layers import to_bronze, to_silver
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.streaming import closed_sessions
from clickmill.streaming.ingest import RULE_METRICS, monitor_rules
from clickmill.streaming.micro_batches import (
    for_each_micro_batch,
    apply_incremental_updates,
)
from clickmill.streaming.replay import in_arrival_order, replay
from clickmill.tables import DAILY_ACTIONS, RAW_EVENTS, SILVER_EVENTS, USER_SESSIONS
from tests import events
from tests.events import DAY, HOUR, LOADED_AT, MINUTE, TEN_AM, Event, utc_from_epoch
from tests.frames import assert_same_rows, collect_tuples

MIDNIGHT = TEN_AM + 14 * HOUR


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends events to a feed and returns the feed as a raw stream."""
    feed_dir = str(tmp_path / "feed")

    def append_events(*rows):
        if rows:
            events.raw(spark, rows).write.mode("append").parquet(feed_dir)
        return spark.readStream.schema(RAW_EVENTS.schema).parquet(feed_dir)

    return append_events


@pytest.fixture
def deliver(spark, warehouse):
    """Return a function that applies one delivery and collects columns from the target table."""

    def apply_delivery(update, delivery_id, rows, table, *columns):
        update(warehouse, Delivery(delivery_id, events.bronze(spark, rows)))
        return sorted(collect_tuples(UpsertTable(warehouse, table).read(), *columns))

    return apply_delivery


def test_replayed_and_empty_deliveries_match_full_rebuild(spark, warehouse):
    feed = events.random_feed(seed=3)
    parts = [feed[:150], [], feed[100:]]
    loads = [
        events.bronze(spark, part, LOADED_AT + timedelta(n))
        for n, part in enumerate(parts)
    ]
    for delivery_id in (0, 1, 2, 2):
        delivery = Delivery(delivery_id, loads[delivery_id])
        incremental.update_sessions(warehouse, delivery)
        incremental.update_daily_actions(warehouse, delivery)
        incremental.update_user_totals(warehouse, delivery)

    silver = to_silver(reduce(DataFrame.union, loads))
    assert_same_rows(SilverLog(warehouse).read(), silver)
    for table, rebuilt in (
        (USER_SESSIONS, gold.user_sessions(silver)),
        (DAILY_ACTIONS, gold.daily_actions(silver)),
        (incremental.USER_TOTALS, engagement.compute_user_totals(silver)),
    ):
        assert_same_rows(UpsertTable(warehouse, table).read(), rebuilt)


def test_retrying_partially_failed_micro_batch_is_idempotent(spark, warehouse, arrive):
    def fail(warehouse, delivery):
        raise OSError("machine lost")

    feed = events.random_feed(seed=4)
    updates = (incremental.update_user_totals, incremental.update_sessions_in_any_order)
    apply_incremental_updates(
        warehouse, to_bronze(arrive(*feed[:150]), LOADED_AT), *updates
    )
    with pytest.raises(Exception, match="machine lost"):
        apply_incremental_updates(
            warehouse, to_bronze(arrive(*feed[150:]), LOADED_AT), updates[0], fail
        )
    apply_incremental_updates(warehouse, to_bronze(arrive(), LOADED_AT), *updates)

    silver = events.silver(spark, feed)
    totals = UpsertTable(warehouse, incremental.USER_TOTALS).read()
    assert_same_rows(totals, engagement.compute_user_totals(silver))
    assert_same_rows(
        UpsertTable(warehouse, USER_SESSIONS).read(), gold.user_sessions(silver)
    )


def test_higher_priority_duplicate_moves_event_and_deletes_empty_session(deliver):
    def platforms_after(delivery_id, *rows):
        update = incremental.update_sessions_in_any_order
        return deliver(update, delivery_id, rows, USER_SESSIONS, "platform")

    assert platforms_after(0, Event(platform=None, file_index=5)) == [(None,)]
    assert platforms_after(1, Event(platform="web", file_index=9)) == [(None,)]
    assert platforms_after(2, Event(platform="mobile", file_index=1)) == [("mobile",)]


def test_ids_colliding_on_pipe_delimiter_are_deduplicated(deliver):
    def users_after(delivery_id, row):
        update = incremental.update_sessions_in_any_order
        return deliver(update, delivery_id, [row], USER_SESSIONS, "user_id")

    assert users_after(0, Event("c", event_id="a|b", file_index=2)) == [("c",)]
    assert users_after(1, Event("b|c", event_id="a", file_index=1)) == [("b|c",)]


# Events at the same index in these lists share a row hash. The first two pairs each have an
# invalid and a valid row; the last two have different event times.
EARLIER_COLLIDING_EVENTS = [
    Event("a|b", event_id=None),
    Event("c", event_id="d", action="purchase"),
    Event("u", uri="2024-01-01 10:00:01|click|x"),
    Event("v|2024-01-01 10:00:00|click", event_date=TEN_AM + DAY, uri="x"),
]
LATER_COLLIDING_EVENTS = [
    Event("b", event_id="a", file_index=1),
    Event("d|c", event_id=None, action="purchase", file_index=1),
    Event("u|2024-01-01 10:00:00|click", event_date=TEN_AM + 1, uri="x", file_index=1),
    Event("v", uri="2024-01-02 10:00:00|click|x", file_index=1),
]


@pytest.mark.parametrize(
    "parts",
    [
        [LATER_COLLIDING_EVENTS + EARLIER_COLLIDING_EVENTS],
        [EARLIER_COLLIDING_EVENTS, LATER_COLLIDING_EVENTS],
    ],
)
def test_merging_colliding_events_matches_full_rebuild(
    spark, warehouse, deliver, parts
):
    silver = events.silver(spark, EARLIER_COLLIDING_EVENTS + LATER_COLLIDING_EVENTS)
    purchases, carts = (
        silver.filter(silver.event_type == x) for x in ("purchase", "add_to_cart")
    )
    assert silver.count() == 3
    for update, table, rebuilt in (
        (incremental.update_sessions, USER_SESSIONS, gold.user_sessions(silver)),
        (incremental.update_daily_actions, DAILY_ACTIONS, gold.daily_actions(silver)),
        (
            incremental.update_user_totals,
            incremental.USER_TOTALS,
            engagement.compute_user_totals(silver),
        ),
        (
            incremental.update_cart_matches,
            incremental.CART_MATCHES,
            conversion.carts_before_purchases(purchases, carts),
        ),
    ):
        snapshots = [deliver(update, i, rows, table) for i, rows in enumerate(parts)]
        assert_same_rows(snapshots[-1], rebuilt.select(*table.columns))
    assert_same_rows(SilverLog(warehouse).read(), silver)


@pytest.mark.parametrize(
    "parts",
    [
        [EARLIER_COLLIDING_EVENTS, LATER_COLLIDING_EVENTS],
        [LATER_COLLIDING_EVENTS, EARLIER_COLLIDING_EVENTS],
    ],
)
def test_sessions_and_visits_handle_collisions_in_any_order(spark, deliver, parts):
    silver = events.silver(spark, EARLIER_COLLIDING_EVENTS + LATER_COLLIDING_EVENTS)
    visits = engagement.visits(gold.session_summaries(silver))
    for update, table, rebuilt in (
        (
            incremental.update_sessions_in_any_order,
            USER_SESSIONS,
            gold.user_sessions(silver),
        ),
        (incremental.update_visits, incremental.VISITS, visits),
    ):
        snapshots = [deliver(update, i, rows, table) for i, rows in enumerate(parts)]
        assert_same_rows(snapshots[-1], rebuilt.select(*table.columns))


# Deduplication reassigns a cart event to another user. The events before and after it stay
# with the original user.
SUPERSEDED_CART_EVENTS = [Event("g|f", action="add_to_cart", event_id="h")]
REPLACEMENT_CART_EVENTS = [
    Event("f", action="add_to_cart", event_id="h|g", file_index=1),
    Event("f", action="add_to_cart", event_date=TEN_AM - MINUTE),
    Event("f", action="purchase", event_date=TEN_AM + MINUTE),
]
FIRST_COPIES = EARLIER_COLLIDING_EVENTS + SUPERSEDED_CART_EVENTS
OTHER_COPIES = LATER_COLLIDING_EVENTS + REPLACEMENT_CART_EVENTS


@pytest.mark.parametrize(
    "parts", [[FIRST_COPIES, OTHER_COPIES], [OTHER_COPIES, FIRST_COPIES]]
)
def test_aggregates_and_carts_handle_collisions_in_any_order(
    spark, warehouse, deliver, parts
):
    silver = events.silver(spark, FIRST_COPIES + OTHER_COPIES)
    purchases, carts = (
        silver.filter(silver.event_type == x) for x in ("purchase", "add_to_cart")
    )
    matches = conversion.carts_before_purchases(purchases, carts)
    for update, table, rebuilt in (
        (
            incremental.update_daily_actions_in_any_order,
            DAILY_ACTIONS,
            gold.daily_actions(silver),
        ),
        (
            incremental.update_user_totals,
            incremental.USER_TOTALS,
            engagement.compute_user_totals(silver),
        ),
        (incremental.update_cart_matches, incremental.CART_MATCHES, matches),
    ):
        snapshots = [deliver(update, i, rows, table) for i, rows in enumerate(parts)]
        assert_same_rows(snapshots[-1], rebuilt.select(*table.columns))
    log = UnorderedSilverLog(warehouse)
    assert_same_rows(log.read(), silver)
    assert_same_rows(spark.table(log.name), silver)


def test_redelivery_updates_dedup_priority_and_corrections_survive_compaction(
    spark, warehouse
):
    log = UnorderedSilverLog(warehouse)
    original = Event("c", event_id="a|b")
    colliding = Event("b|c", event_id="a")

    def merge_event(delivery_id, event, file_index):
        bronze = events.bronze(spark, [event._replace(file_index=file_index)])
        return [
            collect_tuples(df, "user_id")
            for df in log.merge(Delivery(delivery_id, bronze))
        ]

    assert merge_event(0, original, None) == [[("c",)], []]
    assert merge_event(1, original, 5) == [[], []]
    assert merge_event(2, colliding, 7) == [[], []]
    assert merge_event(3, colliding, 3) == [[("b|c",)], [("c",)]]
    log.fold()
    assert (
        merge_event(4, original, 1)
        == merge_event(4, original, 1)
        == [[("c",)], [("b|c",)]]
    )
    assert collect_tuples(log.read(), "user_id", "file_index") == [("c", 1)]


def test_late_event_merges_two_visits_and_retraction_splits_them(deliver):
    def visits_after(delivery_id, *rows):
        columns = ("platform", "session_start", "event_count")
        return deliver(
            incremental.update_visits, delivery_id, rows, incremental.VISITS, *columns
        )

    long_visit = [Event(event_date=MIDNIGHT - 1799 * n) for n in range(1, 121)]
    start = utc_from_epoch(long_visit[-1].event_date)
    next_event = Event(event_date=MIDNIGHT + 1799)
    split_visits = [
        ("web", start, 120),
        ("web", utc_from_epoch(next_event.event_date), 1),
    ]
    assert visits_after(0, *long_visit, next_event) == split_visits
    assert visits_after(1, Event(event_date=MIDNIGHT, file_index=5)) == [
        ("web", start, 122)
    ]
    correction = Event(platform="mobile", event_date=MIDNIGHT, file_index=1)
    assert visits_after(2, correction) == [
        ("mobile", utc_from_epoch(MIDNIGHT), 1),
        *split_visits,
    ]


def test_carts_match_purchases_within_thirty_minutes_in_any_arrival_order(deliver):
    def matches(delivery_id, action, *offsets):
        rows = [
            Event(event_date=MIDNIGHT + offset, action=action) for offset in offsets
        ]
        table = incremental.CART_MATCHES
        columns = ("cart_events", "last_cart_at")
        return deliver(
            incremental.update_cart_matches, delivery_id, rows, table, *columns
        )

    assert matches(0, "purchase", 0) == [(0, None)]
    assert matches(1, "add_to_cart", -1801, -1800, -1800) == [
        (1, utc_from_epoch(MIDNIGHT - 1800))
    ]
    assert matches(2, "add_to_cart", 0, 1) == [(2, utc_from_epoch(MIDNIGHT))]
    assert matches(3, "purchase", 1801) == [
        (1, utc_from_epoch(MIDNIGHT + 1)),
        (2, utc_from_epoch(MIDNIGHT)),
    ]


def test_only_changed_days_are_written(spark, warehouse):
    unchanged = Event(event_date=TEN_AM + DAY)
    deleted = Event(event_date=TEN_AM + 2 * DAY)
    old = events.silver(
        spark, [Event(), Event(event_id="e2"), Event("u2"), unchanged, deleted]
    )
    new = events.silver(
        spark, [Event(), Event("u3"), unchanged._replace(platform="mobile")]
    )
    incremental.apply_silver_changes(warehouse, as_inserts(old), 1)
    for _ in range(2):
        incremental.apply_silver_changes(
            warehouse, diff(old, new, SILVER_EVENTS.key), 2
        )

    daily = UpsertTable(warehouse, DAILY_ACTIONS)
    assert_same_rows(daily.read(), gold.daily_actions(new))
    assert_same_rows(
        daily.read_delivery(2).select("event_date", "is_deleted"),
        [
            (utc_from_epoch(TEN_AM).date(), False),
            (utc_from_epoch(deleted.event_date).date(), True),
        ],
    )


def test_replay_emits_each_row_once_in_arrival_order(spark, warehouse):
    rows = [
        Event(),
        *(
            Event(generation_time=utc_from_epoch(TEN_AM - offset))
            for offset in range(30)
        ),
    ]
    batches = []
    for stream in replay(events.raw(spark, rows)):
        for_each_micro_batch(
            warehouse, "seen", stream, lambda df, _: batches.append(collect_tuples(df))
        )

    assert len(batches) == 3
    for batch, expected in zip(
        batches, ([rows[0], *rows[21:]], rows[11:21], rows[1:11])
    ):
        assert_same_rows(batch, expected)


def test_rule_metrics_accumulate_across_restarts(warehouse, arrive):
    for rows in (
        [Event(), Event(None, file_index=None)],
        [],
        [Event(None, action=None)] * 3,
    ):
        monitor_rules(warehouse, arrive(*rows))
    metrics = UpsertTable(warehouse, RULE_METRICS).read().filter("failed_rows > 0")
    assert_same_rows(
        metrics,
        [
            (0, "user_id_not_null", 1, 3, 0.75),
            (0, "action_not_null", 1, 3, 0.75),
            (None, "user_id_not_null", 0, 1, 1.0),
        ],
    )


def make_event(user_id, event_offset, arrival_offset):
    return Event(
        user_id,
        event_date=TEN_AM + event_offset,
        generation_time=utc_from_epoch(TEN_AM + arrival_offset),
    )


def test_sessions_close_exactly_once_without_losing_events(warehouse, arrive, tmp_path):
    def closed_after(*rows):
        arrive(*rows)
        closed_sessions.close_sessions(warehouse, str(tmp_path / "feed"), LOADED_AT)
        table = DeliveryTable(warehouse, closed_sessions.CLOSED_SESSIONS)
        return sorted(
            collect_tuples(table.read(), "user_id", "session_start", "event_count")
        )

    no_arrival_time = [
        Event("undated"),
        Event("old", event_date=0),
        Event("ahead", event_date=TEN_AM + DAY),
    ]
    assert closed_after(Event("before any clock")) == []
    assert (
        closed_after(
            make_event("u1", 0, 1),
            make_event("fast clock", 400 * DAY, 2),
            *no_arrival_time,
        )
        == []
    )
    assert (
        closed_after(make_event("u1", 0, HOUR), make_event("u1", 9, 89 * MINUTE)) == []
    )
    closed = [("u1", utc_from_epoch(TEN_AM), 2), ("undated", utc_from_epoch(TEN_AM), 1)]
    assert (
        closed_after(
            make_event("u2", 2 * HOUR, 2 * HOUR), make_event("late", 0, 90 * MINUTE)
        )
        == closed
    )
    assert closed_after(make_event("held up", 5, 6)) == closed

    screened = DeliveryTable(warehouse, closed_sessions.SCREENED_EVENTS).read()
    assert dict(
        collect_tuples(screened.select("user_id", "set_aside_as").dropna())
    ) == {
        "before any clock": "unknown_arrival",
        "fast clock": "clock_ahead",
        "ahead": "clock_ahead",
        "old": "too_late",
        "late": "too_late",
        "held up": "session_closed",
    }


def test_backlog_is_processed_file_by_file_with_bounded_state(
    spark, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [make_event(f"u{n % 3}", n * 600, n * 600 + n % 5 * 700) for n in range(240)]
    with in_arrival_order(events.raw(spark, rows[::-1])) as backlog:
        closed_sessions.close_sessions(warehouse, backlog, LOADED_AT, bytes_per_batch=1)

    clock_history = DeliveryTable(warehouse, closed_sessions.FEED_CLOCK).history()
    batches = collect_tuples(clock_history, "delivery_id", "oldest_open_batch")
    assert len(batches) == 8 and all(
        batch_id - oldest <= 1 for batch_id, oldest in batches
    )
    assert_same_rows(
        DeliveryTable(warehouse, closed_sessions.CLOSED_SESSIONS).read(),
        gold.user_sessions(events.silver(spark, rows[:231])),
    )
