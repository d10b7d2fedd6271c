"""Test the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from clickmill.operators import changes, ordering, pruning
from clickmill.operators.expectations import (
    Rule,
    count_rule_results,
    failed_rule_names,
    filter_valid_rows,
)
from clickmill.operators.heavy_hitters import heavy_hitters
from clickmill.operators.joins import asof_join, null_safe_join
from clickmill.operators.quantiles import exact_percentiles
from tests.events import utc_from_epoch
from tests.frames import assert_same_rows, make_df, collect_tuples

GROUPS = ["hot", "hot", "hot", "cold", "", None]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def numbers(chance):
    """Return distinct, unsorted (group, number) pairs."""
    pairs = ((chance.choice(GROUPS), chance.randrange(-300, 300)) for _ in range(250))
    return [*dict.fromkeys(pairs), ("single", 0)]


def sorted_groups(pairs):
    groups = defaultdict(list)
    for group, number in pairs:
        groups[group].append(number)
    return {group: sorted(values) for group, values in groups.items()}


def test_rules_are_evaluated_independently_and_null_fails(spark):
    df = make_df(spark, "n int", [(2,), (3,), (-1,), (None,)])
    rules = [Rule("positive", "n > 0"), Rule("even", "n % 2 = 0")]
    assert collect_tuples(filter_valid_rows(df, rules)) == [(2,)]
    assert_same_rows(
        df.select("n", failed_rule_names(rules)),
        [(2, None), (3, "even"), (-1, "positive,even"), (None, "positive,even")],
    )
    assert_same_rows(
        count_rule_results(df, rules), [("positive", 2, 2), ("even", 1, 3)]
    )
    assert_same_rows(
        count_rule_results(df.limit(0), rules), [("positive", 0, 0), ("even", 0, 0)]
    )


def test_null_join_keys_match_each_other_but_not_empty_strings(spark):
    left = make_df(spark, "k string, a int", [(None, 1), ("", 2)])
    right = make_df(spark, "k string, b int", [(None, 3)])
    assert_same_rows(
        null_safe_join(left, right, ["k"], "left"), [(None, 1, 3), ("", 2, None)]
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("slice_seconds", [7, 10_000])
def test_asof_join_finds_the_nearest_row(
    spark, chance, numbers, forward, slice_seconds
):
    probes = [
        (chance.choice([*GROUPS, "alone"]), chance.randrange(-320, 320))
        for _ in range(200)
    ]
    candidates = sorted_groups(numbers)

    def find_nearest(group, ts):
        if forward:
            return min(
                (utc_from_epoch(n) for n in candidates.get(group, []) if n >= ts),
                default=None,
            )
        return max(
            (utc_from_epoch(n) for n in candidates.get(group, []) if n <= ts),
            default=None,
        )

    null_ts_row = ("hot", None)
    left = make_df(
        spark,
        "k string, asked timestamp",
        [*((k, utc_from_epoch(n)) for k, n in probes), null_ts_row],
    )
    right = make_df(
        spark,
        "k string, found timestamp",
        [*((k, utc_from_epoch(n)) for k, n in numbers), null_ts_row],
    )
    assert_same_rows(
        asof_join(
            left,
            right,
            ["k"],
            "asked",
            "found",
            forward=forward,
            slice_seconds=slice_seconds,
        ),
        [
            *((k, utc_from_epoch(n), find_nearest(k, n)) for k, n in probes),
            (*null_ts_row, None),
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 16, 10_000, None])
def test_with_next_finds_next_row_for_any_block_size(
    spark, numbers, monkeypatch, block_rows
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", block_rows)
    df = make_df(spark, "k string, n int", numbers)
    actual = ordering.with_next(
        df, ["k"], ["n"], ["n"], large_groups=block_rows is not None
    )
    expected = [
        (group, number, next_number, number == values[0])
        for group, values in sorted_groups(numbers).items()
        for number, next_number in zip(values, [*values[1:], None])
    ]
    assert_same_rows(
        actual.select("k", "n", col("next.n").alias("next"), "is_first"), expected
    )


def test_large_groups_must_meet_absolute_and_relative_thresholds(spark):
    df = spark.range(900).selectExpr("id % 3 AS third", "id % 30 AS thirtieth")
    assert ordering.has_large_groups(df, ["third"], least_rows=300)
    assert not ordering.has_large_groups(df, ["third"], least_rows=301)
    assert not ordering.has_large_groups(df, ["thirtieth"], least_rows=1)
    assert not ordering.has_large_groups(df.limit(0), ["third"], least_rows=0)


def test_rows_are_numbered_across_partitions(spark, numbers, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(spark, "k string, n int", numbers)
    expected = [
        (group, number, position)
        for group, values in sorted_groups(numbers).items()
        for position, number in enumerate(reversed(values), start=1)
    ]
    assert_same_rows(ordering.number_rows(df, ["k"], [desc("n")]), expected)
    assert_same_rows(
        ordering.top_per_group(df, ["k"], [desc("n")], 3),
        [row for row in expected if row[2] <= 3],
    )


def test_missing_ranges_finds_gaps_without_enumerating_values(spark, numbers):
    numbers = [*numbers, *numbers[:9], ("hot", 4_095), ("hot", 4_096), ("hot", 10**17)]
    expected = [
        (group, low + 1, high - 1)
        for group, values in sorted_groups(numbers).items()
        for low, high in zip(values, values[1:])
        if high - low > 1
    ]
    df = make_df(spark, "k string, n bigint", numbers)
    assert_same_rows(ordering.missing_ranges(df, ["k"], "n"), expected)


def test_percentiles_are_exact(spark, chance, numbers):
    histogram = [
        (k, n * chance.choice([1, 1, 10**9]), chance.randint(1, 9)) for k, n in numbers
    ]
    histogram += histogram[:40]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    values_by_group = sorted_groups(
        (k, n) for k, n, weight in histogram for _ in range(weight)
    )
    expected = [
        (
            group,
            *(
                values[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for group, values in values_by_group.items()
    ]
    df = make_df(spark, "k string, n bigint, weight bigint", histogram)
    assert_same_rows(exact_percentiles(df, ["k"], "n", "weight", percentiles), expected)


@pytest.mark.parametrize("one_in", [2, 10, 100])
def test_heavy_hitters_are_exactly_the_values_meeting_frequency_threshold(
    spark, chance, one_in
):
    values = ["hot"] * 1_000 + [""] * 300 + ["on the line"] * 30 + ["under it"] * 29
    values += [str(chance.randrange(900)) for _ in range(3_000 - len(values))]
    df = make_df(spark, "k string", [(value,) for value in [*values, *[None] * 500]])
    expected = [
        (value, n, 3_000) for value, n in Counter(values).items() if n * one_in >= 3_000
    ]
    assert_same_rows(heavy_hitters(df, "k", one_in), expected)


def test_diff_emits_inserts_deletes_and_update_images(spark):
    old = make_df(spark, "k string, v int", [("same", None), ("gone", 1), (None, None)])
    new = make_df(spark, "k string, v int", [("same", None), ("", 2), (None, 3)])
    changes_df = changes.diff(old, new, ["k"])
    assert_same_rows(
        changes_df,
        [
            ("delete", "gone", 1),
            ("insert", "", 2),
            ("update_preimage", None, None),
            ("update_postimage", None, 3),
        ],
    )


def test_flags_all_duplicate_keys_without_dropping_rows(spark):
    df = make_df(
        spark, "k string", [("hot",)] * 50 + [(None,)] * 2 + [("",), ("once",)]
    )
    assert_same_rows(
        pruning.flag_candidate_duplicates(df, col("k")),
        [("hot", True)] * 50 + [(None, True)] * 2 + [("", False), ("once", False)],
    )
