"""Tests for counting the table rows that a run leaves unchanged."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from clickmill.plans.runs import compare_states
from tests.frames import make_df, collect_tuples

SCHEMA = "user_id string, uri string, source_filename string"
A, B = ("a", "x", "f"), ("b", "x", "f")


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ([], []),
        ([A, A], [B, B]),
        ([A, A, A, B], [A, B, B, B]),
        (
            [("a", None, None), (None, None, None)],
            [(None, "a", None), (None, None, None)],
        ),
        ([A, A, ("a", "x", "gone")], [A, A, ("a", "x", "new"), ("a", "x", "new")]),
    ],
)
def test_duplicate_rows_and_nulls_are_counted_exactly(spark, old, new):
    states = ({"events": make_df(spark, SCHEMA, rows)} for rows in (old, new))
    unchanged = (Counter(old) & Counter(new)).total()
    assert collect_tuples(compare_states(*states)) == [
        ("events", len(old), len(new), unchanged)
    ]


def test_rows_from_unchanged_and_new_files_are_not_shuffled(spark):
    def make_state(size: int) -> dict[str, DataFrame]:
        return {
            "events": spark.range(size).selectExpr(
                "id", "id DIV 100 AS source_filename"
            )
        }

    result_df = compare_states(make_state(300), make_state(600))
    assert result_df.collect() == [("events", 300, 600, 300)]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "hashpartitioning" not in plan
