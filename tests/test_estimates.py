"""Tests for sketches against exact results, and models against held-out or synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, length

from clickmill.functions.events import ACTIONS, strip_query_and_fragment
from clickmill.jobs.dev_sample import is_sampled
from clickmill.models import (
    anomalies,
    forecast,
    platforms,
    purchases,
    recommendations,
    segments,
)
from clickmill.operators import joins
from clickmill.plans import gold, sketches
from clickmill.queries import estimates, inputs
from clickmill.queries.estimates import TRAIN_BEFORE
from clickmill.security.policies import MASK_USER_ID
from clickmill.session import stage
from clickmill.tables import SESSION_KEY
from tests import events
from tests.events import DAY, HOUR, TEN_AM, Event
from tests.frames import assert_same_rows, make_df, collect_tuples

IS_HELD_OUT = f"event_date >= DATE '{TRAIN_BEFORE}'"


@pytest.fixture(scope="module")
def silver(spark, data_root):
    """Load the largest sample, which has enough held-out sessions and returning users for evaluation."""
    return stage(inputs.silver(spark, str(data_root / "sf0.1")))


@pytest.fixture
def answer(spark, data_root):
    """Return a function that runs a named query on the same sample as `silver`."""
    return lambda query: query(spark, str(data_root / "sf0.1"))


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= max(2, 0.05 * count), key
        assert (estimated[key] == 0) == (count == 0), key


def test_user_sketches_have_bounded_size_and_roll_up_to_any_period(spark):
    rng = random.Random(5)
    days = [date(2024, 1, 28) + timedelta(n) for n in range(6)]
    rows = [
        (
            rng.choice(days),
            rng.choice(["click", "purchase"]),
            str(rng.randrange(60_000)),
        )
        for _ in range(120_000)
    ] + [(date(1969, 12, 31), "click", "")] * 2
    schema = "event_date date, event_type string, user_id string"
    sketches_df = stage(sketches.daily_user_sketches(make_df(spark, schema, rows)))
    assert sketches_df.agg(F.max(length("user_sketch"))).first()[0] < 17_000

    daily_estimates = {
        (day, action): n
        for day, action, _, n in collect_tuples(
            sketches.approx_daily_users(sketches_df)
        )
    }
    assert_close_counts(daily_estimates, Counter(row[:2] for row in set(rows)))

    users, buyers = defaultdict(set), defaultdict(set)
    for day, action, user in rows:
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in [*period_starts.items(), ("all", None)]:
            users[period].add(user)
            buyers[period].update([user] if action == "purchase" else [])
    period_estimates = collect_tuples(sketches.approx_users_per_period(sketches_df))
    for col_index, members_by_period in ((2, users), (3, buyers)):
        exact_counts = {
            period: len(members) for period, members in members_by_period.items()
        }
        assert_close_counts(
            {row[:2]: row[col_index] for row in period_estimates}, exact_counts
        )


def test_estimated_users_are_within_five_percent(silver, answer):
    daily_estimates = collect_tuples(answer(estimates.approx_daily_unique_users))
    exact = collect_tuples(gold.daily_actions(silver))
    assert_close_counts(
        *({row[:3]: row[3] for row in rows} for rows in (daily_estimates, exact))
    )

    stack_args = "'day', event_date, 'week', trunc(event_date, 'week'), "
    stack_args += "'month', trunc(event_date, 'month')"
    periods_df = silver.selectExpr(
        "*", f"stack(4, {stack_args}, 'all', NULL) AS (grain, start)"
    )
    buyer_count = count_distinct(expr("if(event_type = 'purchase', user_id, NULL)"))
    exact = collect_tuples(
        periods_df.groupBy("grain", "start").agg(count_distinct("user_id"), buyer_count)
    )
    rollup = collect_tuples(answer(estimates.approx_unique_users_rollup))
    for col_index in (2, 3):
        assert_close_counts(
            *({row[:2]: row[col_index] for row in rows} for rows in (rollup, exact))
        )


def test_duration_quantile_rank_error_is_within_half_a_percent(silver, answer):
    sessions_df = gold.user_sessions(silver)
    durations = defaultdict(list)
    columns = ("platform", "session_status", "session_duration_seconds")
    for *group_key, seconds in collect_tuples(sessions_df, *columns):
        durations[tuple(group_key)].append(seconds)

    actual = collect_tuples(answer(estimates.approx_session_duration_quantiles))
    assert {row[:2]: row[2] for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for platform, status, _, *quantiles in actual:
        values = np.array(durations[platform, status])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (values < quantile).mean() <= probability + 0.005
            assert (values <= quantile).mean() >= probability - 0.005


def test_dev_sample_has_all_masked_sessions_for_deterministic_ten_percent_of_users(
    silver, answer
):
    sessions_df = gold.user_sessions(silver)
    sample = collect_tuples(answer(estimates.sample_users_for_dev))
    masked_sessions = collect_tuples(
        sessions_df.withColumn("user_id", MASK_USER_ID.apply("user_id"))
    )
    sampled_users = {row[0] for row in sample}
    user_count = len({row[0] for row in masked_sessions})
    assert abs(len(sampled_users) - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1
    assert_same_rows(
        sample, [row for row in masked_sessions if row[0] in sampled_users]
    )

    held_out_sample_df = (
        silver.filter(IS_HELD_OUT)
        .filter(is_sampled())
        .select(MASK_USER_ID.apply("user_id"))
    )
    assert {
        user for (user,) in held_out_sample_df.distinct().collect()
    } <= sampled_users


def test_purchase_model_beats_base_rate_on_held_out_sessions(silver, answer):
    scored_df = answer(estimates.session_purchase_model)
    labels, predictions = np.array(
        collect_tuples(scored_df, "has_purchase", "purchase_probability")
    ).T
    train_df = gold.user_sessions(silver.filter(f"NOT {IS_HELD_OUT}"))
    base_rate = train_df.filter("purchase_count > 0").count() / train_df.count()

    def log_loss(probabilities):
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    assert len(labels) == gold.user_sessions(silver.filter(IS_HELD_OUT)).count()
    assert log_loss(predictions) <= 0.85 * log_loss(base_rate)


def test_purchase_model_has_no_label_leakage(silver):
    filtered_df = silver.filter(f"NOT ({IS_HELD_OUT} AND event_type = 'purchase')")
    full_scores, filtered_scores = (
        {
            row[:3]: row[-1]
            for row in collect_tuples(
                purchases.predict_purchase_probability(df, TRAIN_BEFORE)
            )
        }
        for df in (silver, filtered_df)
    )
    assert filtered_scores == pytest.approx(
        {session: full_scores[session] for session in filtered_scores}, abs=1e-6
    )


def test_platform_model_meets_accuracy_threshold_without_label_leakage(silver, answer):
    swap_platform_sql = f"""CASE WHEN {IS_HELD_OUT} AND platform = 'web' THEN 'mobile'
                       WHEN {IS_HELD_OUT} AND platform = 'mobile' THEN 'web' ELSE platform END"""
    predictions = collect_tuples(answer(estimates.missing_platform_model))
    swapped_df = silver.withColumn("platform", expr(swap_platform_sql))
    swapped_predictions = collect_tuples(
        platforms.infer_platforms(swapped_df, TRAIN_BEFORE)
    )
    assert np.mean([row[1] == row[4] for row in predictions if row[1]]) >= 0.75
    null_platform_df = gold.user_sessions(silver).filter("platform IS NULL")
    assert_same_rows(
        [r[:3] for r in predictions if r[1] is None],
        null_platform_df.select(*SESSION_KEY),
    )
    probabilities = sorted(row[3] for row in predictions)
    assert sorted(row[3] for row in swapped_predictions) == pytest.approx(
        probabilities, abs=1e-6
    )


def test_segments_have_low_variance_and_most_users_match_nearest_centroid(answer):
    columns = [f"{action}_share" for action in ACTIONS]
    users = np.array(
        collect_tuples(answer(estimates.user_segments), *columns, "segment")
    )
    shares = users[:, :-1]
    labels = users[:, -1].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    assert np.allclose(shares.sum(axis=1), 1)
    assert len(np.unique(users, axis=0)) == len(np.unique(shares, axis=0))

    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.7 * (
        (shares - shares.mean(0)) ** 2
    ).sum()


def test_forecast_matches_numpy_least_squares_fit(spark):
    first_day = date(2024, 1, 3)
    counts = np.random.default_rng(6).integers(0, 9, size=28)
    rows = [
        (first_day + timedelta(n), "click", int(c)) for n, c in enumerate(counts) if c
    ]
    daily_df = make_df(
        spark, "event_date date, event_type string, event_count bigint", rows
    )
    design_matrix = np.column_stack([np.tile(np.eye(7), (4, 1)), np.arange(28)])
    coefs = np.linalg.lstsq(design_matrix[:21], counts[:21])[0]

    def build_expected_row(action, n):
        values = (
            (design_matrix[n] @ coefs, coefs[-1], int(counts[n]))
            if action == "click"
            else (0.0, 0.0, 0)
        )
        return (action, first_day + timedelta(n), *values)

    assert_same_rows(
        forecast.forecast_next_week(daily_df, first_day, weeks=3),
        [build_expected_row(action, n) for action in ACTIONS for n in range(21, 28)],
    )


def pages_by_user(df):
    pages = defaultdict(set)
    for user, page in collect_tuples(df, "user_id", "page"):
        pages[user].add(page)
    return pages


def test_recommendations_beat_popularity_baseline(silver, answer):
    visits_df = silver.withColumn("page", strip_query_and_fragment("uri"))
    train_pages, held_out_pages = (
        pages_by_user(visits_df.filter(f"{negation} {IS_HELD_OUT}"))
        for negation in ("NOT", "")
    )
    recommended = pages_by_user(answer(estimates.page_recommendations))
    popular_pages = [
        page
        for page, _ in Counter(
            p for ps in train_pages.values() for p in ps
        ).most_common()
    ]

    hits = baseline_hits = 0
    for user, pages in train_pages.items():
        baseline_pages = [
            page for page in popular_pages[: len(pages) + 10] if page not in pages
        ][:10]
        assert (
            len(recommended[user] - pages)
            == len(recommended[user])
            == len(baseline_pages)
        )
        hits += bool(held_out_pages[user] & recommended[user])
        baseline_hits += bool(held_out_pages[user].intersection(baseline_pages))
    assert hits > baseline_hits


@pytest.mark.parametrize("huge_site", [False, True])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, huge_site):
    if huge_site:
        monkeypatch.setattr(recommendations, "RANKS_PER_ROW", 4)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(8)
    all_pages = ["", *(f"/{section}/{i}" for section in "abc" for i in range(9))]
    visited_pages = {
        f"u{n}": set(rng.sample(all_pages, rng.randint(1, 12))) for n in range(20)
    }
    visited_pages.update({"crawler": set(all_pages), "": set(all_pages[:-2])})
    visitor_counts = Counter(page for pages in visited_pages.values() for page in pages)

    def score(user, page):
        section_pages = [other for other in all_pages if other[:3] == page[:3]]
        personalized_score = len(visited_pages[user].intersection(section_pages)) * (
            visitor_counts[page] / sum(visitor_counts[other] for other in section_pages)
        )
        return (
            personalized_score
            + recommendations.CROWD_WEIGHT
            * visitor_counts[page]
            / visitor_counts.total()
        )

    expected = []
    for user, pages in visited_pages.items():
        top_pages = sorted(
            (-score(user, page), page) for page in all_pages if page not in pages
        )[:3]
        expected += [
            (user, rank, page, -neg_score)
            for rank, (neg_score, page) in enumerate(top_pages, 1)
        ]
    rows = [
        Event(user, uri=f"{page}?from=x")
        for user, pages in visited_pages.items()
        for page in pages
    ]
    rows.append(Event("u0", event_date=TEN_AM + 99 * DAY, uri="/held/out"))
    actual_df = recommendations.recommend_pages(
        events.silver(spark, rows), TRAIN_BEFORE, count=3
    )
    assert_same_rows(actual_df, expected)


def test_only_injected_crawler_and_shared_id_are_flagged(spark):
    rng = random.Random(9)

    def make_session_events(user, start, event_count, interval_seconds):
        return [
            Event(user, None, start + n * interval_seconds, uri=f"/p/{n}")
            for n in range(event_count)
        ]

    rows = make_session_events("crawler", TEN_AM, 600, 1)
    for i in range(300):
        rows += make_session_events(
            f"u{i % 200}", TEN_AM + i * HOUR, rng.randint(1, 12), 40
        )
        rows += make_session_events("shared", TEN_AM + i * 1800, rng.randint(1, 12), 40)
    flagged_df = anomalies.unusual_sessions(events.silver(spark, rows)).filter(
        "is_unusual"
    )
    assert Counter(collect_tuples(flagged_df, "user_id", "verdict")) == {
        ("crawler", "crawler"): 1,
        ("shared", "shared_id"): 300,
    }


def test_anomaly_detection_flags_all_large_sessions_but_few_users(answer):
    scored_df = answer(estimates.unusual_session_detection)
    rows = collect_tuples(scored_df, "user_id", "event_count", "is_unusual")
    assert {is_unusual for _, count, is_unusual in rows if count >= 100} == {True}
    assert len({row[0] for row in rows if row[2]}) < 0.02 * len(
        {row[0] for row in rows}
    )


@pytest.mark.parametrize(
    "rows", [[], [Event(event_date=TEN_AM + 99 * DAY)]], ids=["none", "one"]
)
def test_models_handle_empty_training_data(spark, rows):
    silver_df = events.silver(spark, rows)
    assert len(
        collect_tuples(purchases.predict_purchase_probability(silver_df, TRAIN_BEFORE))
    ) == len(rows)
    assert len(
        collect_tuples(platforms.infer_platforms(silver_df, TRAIN_BEFORE))
    ) == len(rows)
    assert len(collect_tuples(segments.user_segments(silver_df))) == len(rows)
    assert len(collect_tuples(anomalies.unusual_sessions(silver_df))) == len(rows)
    assert (
        collect_tuples(recommendations.recommend_pages(silver_df, TRAIN_BEFORE)) == []
    )
