"""Tests for row-level security, column masking and the group directory."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from clickmill.jobs.refresh import refresh_all, refresh_sessions
from clickmill.queries.inputs import scratch_namespace, scratch_warehouse
from clickmill.security import directory
from clickmill.security.policies import MASK_URI, AccessPolicies, Reader
from clickmill.tables import BRONZE_EVENTS, DAILY_ACTIONS, SILVER_EVENTS, USER_SESSIONS
from tests import events
from tests.frames import assert_same_rows, make_df, collect_tuples

PRIVILEGED_READER = Reader(("users", "senior_analysts"))


def pseudonym(user_id):
    return "MASKED_" + hashlib.sha256(user_id.encode()).hexdigest()


@pytest.fixture(scope="module")
def policies(spark):
    access_policies = AccessPolicies(
        scratch_warehouse(spark), function_namespace=scratch_namespace()
    )
    refresh_all(access_policies.warehouse, events.bronze(spark, events.MORNING_EVENTS))
    access_policies.apply()
    access_policies.apply()
    return access_policies


def test_privileged_readers_see_all_rows_unmasked(spark, policies, morning_silver):
    assert_same_rows(policies.read(SILVER_EVENTS, PRIVILEGED_READER), morning_silver)
    for table in (USER_SESSIONS, DAILY_ACTIONS):
        stored_df = spark.table(policies.warehouse.name_of(table.name))
        assert_same_rows(policies.read(table, PRIVILEGED_READER), stored_df)


# The last group name is a SQL injection attempt that tries to break out of a string literal.
@pytest.mark.parametrize(
    "groups", [(), ("Senior_Analysts", "senior_analysts "), ("x\\', 'senior_analysts",)]
)
def test_unprivileged_readers_see_masked_values(policies, groups):
    rows = collect_tuples(
        policies.read(SILVER_EVENTS, Reader(groups)), "user_id", "event_id", "uri"
    )
    assert len(rows) == 8
    assert set(rows) == {
        (pseudonym(user_id), "REDACTED", uri)
        for user_id in ("u1", "u2")
        for uri in ("a.example.com/***", None)
    }


@pytest.mark.parametrize(
    ("today", "visible_rows"),
    [(date(2023, 1, 1), 5), (date(2024, 1, 3), 5), (date(2024, 1, 4), 1), (None, 0)],
)
def test_row_filter_allows_last_three_days_and_future_dates(
    policies, today, visible_rows
):
    assert policies.read(DAILY_ACTIONS, Reader(today=today)).count() == visible_rows


def test_policy_functions_are_callable_from_sql(spark, policies):
    namespace = policies.function_namespace
    result_df = spark.sql(
        f"""SELECT {namespace}.cls_mask_user_id('', array('users')) AS empty_user,
                   {namespace}.cls_mask_user_id('u1', NULL) AS unknown_reader,
                   {namespace}.cls_mask_user_id(NULL, array('users')) AS no_user,
                   {namespace}.cls_mask_event_id(NULL, array('users')) AS no_event,
                   {namespace}.rls_recent_date_filter(current_date() - 2, array('users')) AS recent,
                   {namespace}.rls_recent_date_filter(current_date() - 3, array('users')) AS old,
                   {namespace}.rls_recent_date_filter(NULL, array('users')) AS no_day"""
    )
    assert collect_tuples(result_df) == [
        (pseudonym(""), pseudonym("u1"), None, "REDACTED", True, False, False)
    ]


def test_uri_mask_keeps_only_valid_host(spark):
    # The username and password are dummy test credentials.
    expected = {
        "https://someone:made-up@Shop.example.com:8443/a?b#c": "Shop.example.com/***",
        "http://192.0.2.1/café": "192.0.2.1/***",
        "https://shop_1.example.com/": None,
        "https://bücher.example/": None,
        "https://shop.example.com/a b": None,
        "https://shop.example.com/%zz": None,
        "/no/host": None,
        "": None,
        None: None,
    }
    df = make_df(spark, "uri string", [(uri,) for uri in expected])
    assert_same_rows(df.select("uri", MASK_URI.apply("uri")), expected.items())


def test_restricted_view_reflects_refreshed_table(spark, warehouse):
    refresh_sessions(warehouse, events.silver(spark, [events.Event("before")]))
    AccessPolicies(warehouse).apply(USER_SESSIONS)
    refresh_sessions(warehouse, events.silver(spark, [events.Event("after")]))
    view_df = spark.table(warehouse.name_of("gold_user_sessions_restricted"))
    assert collect_tuples(view_df, "user_id") == [(pseudonym("after"),)]


def test_reading_table_without_policies_is_denied(policies):
    with pytest.raises(PermissionError):
        policies.read(BRONZE_EVENTS, Reader())


def test_privilege_is_inherited_through_groups_only(spark):
    members = [
        ("ada", "reader", "team"),
        ("ada", "reader", "team"),
        ("team", "group", "unit"),
        ("unit", "group", "team"),
        ("unit", "group", "senior_analysts"),
        ("unit", "reader", "guests"),
        ("guests", "service", "senior_analysts"),
    ]
    df = make_df(
        spark, "member_name string, member_kind string, group_name string", members
    )
    assert directory.look_up_reader(df, "ada") == Reader(
        ("senior_analysts", "team", "unit")
    )
    assert directory.look_up_reader(df, "ADA") == Reader()
    assert_same_rows(
        directory.reader_groups(df),
        [
            ("ada", "team", 1, False),
            ("ada", "unit", 2, False),
            ("ada", "senior_analysts", 3, True),
            ("unit", "guests", 1, False),
        ],
    )
