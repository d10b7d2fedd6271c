"""Test the bronze, silver and gold layers and the dashboard against hand-computed values."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from clickmill.functions.clock import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from clickmill.plans import audits, dashboard, gold, layers
from clickmill.plans.layers import to_bronze, to_silver
from tests import events
from tests.awkward import EDGE_CASE_EPOCHS
from tests.events import (
    HOUR,
    LOADED_AT,
    MORNING_EVENTS,
    PAGE,
    TEN_AM,
    Event,
    utc_from_epoch,
)
from tests.frames import assert_same_rows, collect_tuples

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_each_rule_drops_its_invalid_row(spark, morning_silver):
    raw = events.raw(spark, MORNING_EVENTS)
    bronze = events.bronze(spark, MORNING_EVENTS)
    assert (raw.count(), bronze.count(), morning_silver.count()) == (15, 12, 8)
    assert_same_rows(
        audits.expectation_metrics(raw, bronze),
        [
            ("bronze", "user_id_not_null", 14, 1),
            ("bronze", "action_not_null", 14, 1),
            ("bronze", "event_date_exists", 14, 1),
            ("silver", "valid_action", 10, 1),
            ("silver", "event_id_not_null", 10, 1),
            ("silver", "uri_not_null", 10, 1),
        ],
    )


def test_only_out_of_range_timestamps_are_dropped(spark):
    bronze = events.bronze(
        spark, [Event(event_date=epoch) for epoch in EDGE_CASE_EPOCHS]
    )
    expected = [
        (epoch, utc_from_epoch(epoch))
        for epoch in (MIN_EPOCH_SECONDS, -1801, -1, 0, MAX_EPOCH_SECONDS)
    ]
    assert_same_rows(bronze.select("event_date", "event_timestamp"), expected)


def test_ingestion_timestamp_defaults_to_now_and_can_be_overridden(spark):
    raw = events.raw(spark, [Event()])
    [(load_ts,)] = collect_tuples(to_bronze(raw), "ingestion_timestamp")
    assert datetime.now(timezone.utc) - load_ts.replace(
        tzinfo=timezone.utc
    ) < timedelta(minutes=5)

    non_utc_time = datetime(2024, 4, 1, 1, tzinfo=timezone(timedelta(hours=9)))
    actual = collect_tuples(
        to_bronze(raw, non_utc_time), "ingestion_timestamp", "load_date"
    )
    assert actual == [(datetime(2024, 3, 31, 16), date(2024, 3, 31))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hash_date_and_window_use_utc_in_any_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    # This hour is ambiguous in New York because of the DST transition.
    silver = events.silver(spark, [Event("é", event_date=1_730_615_999)])
    digest = hashlib.sha256(
        f"e1|é|2024-11-03 06:39:59|click|{PAGE}".encode()
    ).hexdigest()
    assert collect_tuples(
        gold.with_session_start(silver), "row_hash", "event_date", "session_start"
    ) == [(digest, date(2024, 11, 3), datetime(2024, 11, 3, 6, 30))]


def test_deduplication_orders_by_load_time_batch_file_then_platform(spark):
    first_load = [
        Event(file_index=None, source_filename="a"),
        Event(file_index=2, source_filename="a"),
        Event(file_index=1, source_filename="c", platform="app"),
        Event(file_index=1, source_filename="b", platform=None),
        Event(file_index=1, source_filename="b", platform="web"),
        Event(file_index=1, source_filename="b", platform="mobile"),
    ]
    second_load = events.bronze(
        spark, [Event(file_index=0)], LOADED_AT + timedelta(seconds=1)
    )
    silver = to_silver(second_load.union(events.bronze(spark, first_load)))
    assert collect_tuples(silver, "file_index", "source_filename", "platform") == [
        (1, "b", "mobile")
    ]


def test_events_are_duplicates_iff_hash_inputs_match(spark):
    time = "2024-01-01 10:00:00"
    later = "2024-01-01 10:00:01"
    rows = [
        Event("b|c", event_id="a", file_index=1),
        Event("c", event_id="a|b", file_index=2),
        Event("u", uri=f"{later}|click|x", file_index=3),
        Event(f"u|{time}|click", event_date=TEN_AM + 1, uri="x", file_index=4),
        Event("u", uri="x", file_index=5),
    ]
    assert_same_rows(
        events.silver(spark, rows).select("file_index"), [(1,), (3,), (5,)]
    )


def test_rules_and_filters_apply_after_deduplication(spark):
    rows = [
        Event("a|b", event_id=None, file_index=1),
        Event("b", event_id="a", file_index=2),
        Event("y|z", event_id="x", file_index=3),
        Event("z", event_id="x|y", file_index=4),
        Event("z", file_index=5),
    ]
    bronze = events.bronze(spark, rows)
    assert_same_rows(to_silver(bronze).select("file_index"), [(3,), (5,)])
    assert collect_tuples(
        to_silver(bronze, only=col("user_id") == "z"), "file_index"
    ) == [(5,)]


def test_silver_is_invariant_to_order_duplicates_and_partitioning(spark):
    feed = events.random_feed(seed=2)
    perturbed_df = events.bronze(spark, feed[::-1] + feed[:100]).repartition(5)
    assert_same_rows(to_silver(perturbed_df), events.silver(spark, feed))


def test_sessions_use_thirty_minute_tumbling_windows(morning_silver):
    ten = utc_from_epoch(TEN_AM)
    ten_thirty = utc_from_epoch(TEN_AM + 1800)
    eleven = utc_from_epoch(TEN_AM + HOUR)
    midnight = TEN_AM + 14 * HOUR
    assert_same_rows(
        gold.user_sessions(morning_silver),
        [
            ("u1", "web", "active", ten, ten_thirty, 1499, 3, 3, 1, 1),
            ("u1", "web", "passive", ten_thirty, eleven, 60, 2, 1, 2, 0),
            ("u1", "mobile", "passive", ten, ten_thirty, 0, 1, 1, 0, 0),
            ("u2", None, "passive", ten, ten_thirty, 0, 1, 1, 0, 0),
            (
                "u2",
                "web",
                "passive",
                utc_from_epoch(midnight),
                utc_from_epoch(midnight + 1800),
                0,
                1,
                1,
                0,
                0,
            ),
        ],
    )


def test_window_length_and_activity_threshold_are_configurable(morning_silver):
    sessions = gold.user_sessions(morning_silver, seconds=HOUR, active_from=5)
    active = sessions.filter("session_status = 'active'")
    assert collect_tuples(active, "session_end", "event_count") == [
        (utc_from_epoch(TEN_AM + HOUR), 5)
    ]


def test_daily_actions_are_sorted_and_rounded_shares_need_not_total_100(morning_silver):
    assert collect_tuples(gold.sort_by_date(gold.daily_actions(morning_silver))) == [
        (FIRST, "add_to_cart", 1, 1, 7, Decimal("14.29")),
        (FIRST, "click", 2, 1, 7, Decimal("28.57")),
        (FIRST, "purchase", 3, 1, 7, Decimal("42.86")),
        (FIRST, "search", 1, 1, 7, Decimal("14.29")),
        (SECOND, "pageview", 1, 1, 1, Decimal("100.00")),
    ]


def test_share_is_rounded_from_a_double(spark):
    rows = [
        Event(action="click" if n < 23 else "scroll", event_id=str(n))
        for n in range(160)
    ]
    clicks = gold.daily_actions(events.silver(spark, rows)).filter(
        "event_type = 'click'"
    )
    assert collect_tuples(clicks, "action_share_pct") == [(Decimal("14.37"),)]


def collect_widget_metrics(silver, **filters):
    daily = gold.daily_actions(silver)
    sessions = gold.user_sessions(silver)
    df = dashboard.all_widgets(daily, sessions, **filters)
    return {
        (widget, day, category): measure
        for widget, day, category, measure in collect_tuples(df)
    }


def test_dashboard_sums_overcount_but_exact_measures_do_not(morning_silver):
    metrics = collect_widget_metrics(morning_silver)
    assert metrics["total_daily_events", FIRST, None] == 28
    assert metrics["unique_users_over_time", FIRST, None] == 4
    assert metrics["action_share_breakdown", None, "pageview"] == 100
    assert metrics["purchase_rate", None, None] == 0.4
    assert metrics["avg_purchases_per_purchasing_session", None, None] == 1.5
    assert metrics["purchase_rate_by_platform", None, "web"] == 2 / 3

    exact = collect_tuples(dashboard.exact_measures(morning_silver))
    assert ("day", FIRST, None, 7, 2, 87.5, 4) in exact
    assert ("action", None, "pageview", 1, 1, 12.5, 1) in exact


def test_date_filter_applies_only_to_daily_charts(morning_silver):
    metrics = collect_widget_metrics(morning_silver, day=SECOND)
    assert ("total_daily_events", FIRST, None) not in metrics
    assert metrics["date_facet", FIRST, None] == 4
    assert metrics["purchase_rate", None, None] == 0.4


@pytest.mark.parametrize(
    ("platform", "rate", "purchases"),
    [("web", 2 / 3, 1.5), (None, 0, None), ("tv", None, None)],
)
def test_platform_filter_applies_only_to_counters(
    morning_silver, platform, rate, purchases
):
    metrics = collect_widget_metrics(morning_silver, platform=platform)
    assert metrics["purchase_rate", None, None] == rate
    assert metrics["avg_purchases_per_purchasing_session", None, None] == purchases
    assert metrics["platform_facet", None, "mobile"] == 1
    assert metrics["total_daily_events", FIRST, None] == 28


def test_facet_keeps_values_excluded_by_other_filters(morning_silver):
    sessions = gold.user_sessions(morning_silver)
    facet_df = dashboard.facet(sessions, "platform", col("session_status") == "active")
    assert_same_rows(facet_df, [("web", 3, 1), ("mobile", 1, 0), (None, 1, 0)])


def test_reconciliation_detects_stale_table(spark, morning_silver):
    stale = gold.user_sessions(morning_silver.filter(col("event_date") == FIRST))
    bronze = events.bronze(spark, MORNING_EVENTS)
    daily = gold.daily_actions(morning_silver)
    assert_same_rows(
        audits.reconcile_layers(bronze, morning_silver, stale, daily),
        [(FIRST, 11, 1, 3, 7, 7, 7, True), (SECOND, 1, 0, 0, 1, 0, 1, False)],
    )


def test_union_of_silver_and_rejected_events_equals_deduplicated_bronze(spark):
    # The pipe delimiter makes each invalid row collide with a valid one. Deduplication keeps
    # the invalid row in the first pair and the valid row in the second.
    colliding_events = [
        Event("a|b", event_id=None),
        Event("b", event_id="a", file_index=1),
        Event("c|d", event_id=None, file_index=1),
        Event("d", event_id="c"),
    ]
    for feed in (MORNING_EVENTS * 2, MORNING_EVENTS + colliding_events):
        bronze = events.bronze(spark, feed)
        actual = to_silver(bronze).union(layers.get_rejected_events(bronze))
        assert_same_rows(
            actual, layers.deduplicate(layers.as_events(bronze)).select(*actual.columns)
        )
