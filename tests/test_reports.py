"""Tests for navigation, acquisition and feed health reports against hand-calculated values."""

from __future__ import annotations

import pytest

from clickmill.functions.events import extract_query_parameter
from clickmill.operators.ordering import LEAST_LARGE_GROUP
from clickmill.plans import acquisition, audits, monitoring, navigation
from clickmill.plans.layers import TimeRange
from clickmill.plans.navigation import SessionPaths
from clickmill.session import stage
from tests import events
from tests.events import DAY, HOUR, TEN_AM, Event, utc_from_epoch
from tests.frames import assert_same_rows, make_df, collect_tuples

WEEK = 7 * DAY


def session(user_id, *steps):
    """Build one event per `(action, uri)` step, ten seconds apart."""
    return [
        Event(user_id, None, TEN_AM + 10 * i, *step) for i, step in enumerate(steps)
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_purchase_probability_ignores_events_after_first_purchase(spark, crowded):
    rows = [
        *session(
            "u1",
            ("click", "/a"),
            ("click", "/b?x"),
            ("purchase", "/c"),
            ("click", "/d"),
        ),
        *session("u2", ("click", "/b#y")),
        *session("u3", ("purchase", "/c"), ("click", "/b"), ("purchase", "/c")),
    ]
    paths = SessionPaths(events.silver(spark, rows), crowded)
    probabilities_df = navigation.purchase_probability_by_page(paths, iterations=2)
    assert_same_rows(probabilities_df, [("/a", 1, 0.5), ("/b", 2, 0.5)])


def test_splitting_skewed_sessions_into_blocks_preserves_transitions(spark):
    skewed_events = [
        Event(
            "shared",
            action="click" if i < 9_990 else "purchase",
            uri=f"/{i}",
            event_id=f"e{i}",
        )
        for i in range(LEAST_LARGE_GROUP)
    ]
    silver_df = stage(
        events.silver(spark, [*events.random_feed(seed=7), *skewed_events])
    )
    assert navigation.has_skewed_sessions(silver_df)
    assert not navigation.has_skewed_sessions(silver_df.filter("uri != '/0'"))

    split, unsplit = (SessionPaths(silver_df, is_skewed) for is_skewed in (True, False))
    assert_same_rows(
        navigation.action_transitions(split), navigation.action_transitions(unsplit)
    )
    assert_same_rows(
        *(paths.up_to_first_purchase().steps("page") for paths in (split, unsplit))
    )


def test_session_is_attributed_to_entry_page(spark):
    rows = [
        *session("u1", ("pageview", "/a?x"), ("purchase", "/b")),
        *session("u2", ("pageview", "/a#y")),
        *session("", ("purchase", "")),
    ]
    entry_pages_df = acquisition.entry_pages(events.silver(spark, rows * 2))
    assert_same_rows(
        entry_pages_df, [("/a", 2, 1, 1, 0.5, 0.5), ("", 1, 1, 1, 1.0, 1.0)]
    )


def test_extract_query_parameter_returns_first_exact_match(spark):
    expected = {
        "/?q=a&q=b": "a",
        "/?x=1&q=a+b#c": "a+b",
        "/?faq=a": None,
        "/?x=?q=a": None,
        "/#top?q=a": None,
        "/&q=a": None,
        "/?q=&q=b": None,
        None: None,
    }
    df = make_df(spark, "uri string", [(uri,) for uri in expected])
    assert (
        dict(collect_tuples(df.withColumn("q", extract_query_parameter("uri", "q"))))
        == expected
    )


def test_search_conversion_counts_only_subsequent_purchases(spark):
    rows = [
        *session(
            "u1", *[("search", "/?q=hat")] * 2, ("purchase", "/"), ("search", "/?q=cap")
        ),
        *session("u2", ("search", "/?q=hat"), ("click", "/?q=not+a+search")),
    ]
    conversion_df = acquisition.search_term_conversion(events.silver(spark, rows))
    assert_same_rows(
        conversion_df, [("hat", 3, 2, 2, 1, 0.5), ("cap", 1, 1, 1, 0, 0.0)]
    )


def test_hourly_volume_flags_outage_and_surge_but_not_crawler(spark):
    users_per_week = [20, 22, 0, 19, 90, 21]
    rows = [
        Event(f"u{i}", event_date=TEN_AM + week * WEEK)
        for week, user_count in enumerate(users_per_week)
        for i in range(user_count)
    ]
    rows += [
        Event("crawler", event_date=TEN_AM + second) for second in range(-500, 500)
    ]
    period = TimeRange(TEN_AM - 1, TEN_AM + 5 * WEEK + HOUR)
    hourly_df = monitoring.hourly_volume(events.silver(spark, rows), period)
    assert hourly_df.count() == 5 * 168 + 1
    assert_same_rows(
        hourly_df.filter("verdict != 'normal'").select(
            "hour_start", "usual_users", "verdict"
        ),
        [
            (utc_from_epoch(TEN_AM + 2 * WEEK), 21.0, "drop"),
            (utc_from_epoch(TEN_AM + 4 * WEEK), 21.0, "surge"),
        ],
    )


def test_rejected_actions_match_only_similar_valid_actions(spark):
    expected = {
        " PURCHASE": "purchase",
        "page_view": "pageview",
        "clíck": "click",
        "": None,
    }
    df = events.raw(
        spark, [Event(action=action) for action in (*expected, "signup", "click", None)]
    )
    actual = collect_tuples(monitoring.rejected_actions(df), "action", "likely_action")
    assert dict(actual) == {**expected, "signup": None}


def test_reused_event_ids_ignores_row_superseded_by_duplicate_with_different_id(spark):
    rows = [
        Event("c", event_id="a|b", file_index=1),
        Event("b|c", event_id="a", file_index=2),
        Event("u1", event_id="a"),
        *(Event(user_id, event_id="") for user_id in ("u1", "u1", "u2")),
    ]
    reused_ids_df = audits.reused_event_ids(events.bronze(spark, rows))
    assert collect_tuples(reused_ids_df, "event_id", "event_count", "user_count") == [
        ("", 2, 2)
    ]
