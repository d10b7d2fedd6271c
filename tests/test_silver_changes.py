"""Tests for silver change detection against a full diff on the row hash."""

from __future__ import annotations

from clickmill.jobs.refresh import diff_silver
from clickmill.operators.changes import (
    diff,
    split_by_shared_keys,
    drop_unchanged_groups,
)
from clickmill.plans.layers import to_silver, to_silver_all_columns
from clickmill.tables import SILVER_CONTENT
from tests import events
from tests.events import MORNING_EVENTS, Event
from tests.frames import assert_same_rows, make_df, collect_tuples


def test_diff_silver_matches_full_diff_on_row_hash(spark):
    moved = Event(event_id="moved", source_filename="/b")
    before = [
        moved,
        Event("b|c", event_id="a"),
        Event(event_id="gone", source_filename="/c"),
    ]
    after = [
        moved._replace(source_filename="/d"),
        Event("c", event_id="a|b"),
        Event(event_id="x"),
    ]
    unchanged = [row._replace(source_filename="/kept") for row in MORNING_EVENTS]
    old, new = (events.silver(spark, unchanged + rows) for rows in (before, after))
    actual = diff_silver(old, new)
    expected = diff(old, new.select(*SILVER_CONTENT), ["row_hash"])
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected)
    assert collect_tuples(actual, "change_type").count(("update_preimage",)) == 2


def test_unchanged_groups_are_dropped_from_both_snapshots(spark):
    common = [("same", "a", None), (None, "a", "b")]
    before = [("null moves", "a", None), ("gone", "a", "b")]
    after = [("null moves", None, "a")]
    dfs = (
        make_df(spark, "k string, x string, y string", common + rows)
        for rows in (before, after)
    )
    old_df, new_df = drop_unchanged_groups(*dfs, "k")
    assert_same_rows(old_df, before)
    assert_same_rows(new_df, after)


def test_split_by_shared_keys_separates_matched_and_unmatched_rows(spark):
    matched, unmatched = split_by_shared_keys(
        spark.range(100), spark.range(98, 200), "id"
    )
    for df, ids in zip(
        [*matched, *unmatched], [(98, 99), (98, 99), range(98), range(100, 200)]
    ):
        assert_same_rows(df, [(row_id,) for row_id in ids])


def test_to_silver_all_columns_matches_to_silver_without_shuffling_hash(spark):
    edge_cases = [
        Event("b|c", event_id="a"),
        Event("c", event_id="a|b", file_index=1),
        Event("x|y", event_id=None),
        Event("y", event_id="x", file_index=1),
        Event("", event_id="", uri=""),
        Event("é ü", event_id="😀", uri="ß"),
    ]
    bronze_df = events.bronze(spark, edge_cases + events.random_feed(seed=3))
    silver_df = to_silver_all_columns(bronze_df)
    plan = silver_df._jdf.queryExecution().executedPlan().toString()
    assert "sha2" not in plan.partition("Exchange")[2]
    assert_same_rows(silver_df, to_silver(bronze_df))
