"""Tests for the physical plan properties that jobs need to scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from clickmill.jobs import incremental
from clickmill.jobs.silver_log import Delivery, merge_silver
from clickmill.operators import joins
from clickmill.plans import gold
from clickmill.queries import inputs
from clickmill.queries.dashboard import filter_by_date
from clickmill.session import stage
from clickmill.sources import deliveries
from clickmill.sources.warehouse import table_writer
from tests import events
from tests.events import TEN_AM, Event


@pytest.fixture
def plan(configure):
    """Return a function that renders a physical plan, root first, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_silver(spark, awkward_data):
    return stage(inputs.silver(spark, awkward_data))


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def columns_read(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_silver_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, awkward_data, plan
):
    plan_text = plan(inputs.silver(spark, awkward_data))
    assert count_shuffles(plan_text) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan_text)
    assert "generation_time" not in columns_read(plan_text)[0]


def test_sessions_are_partially_aggregated_before_single_shuffle(stored_silver, plan):
    plan_text = plan(gold.user_sessions(stored_silver))
    assert count_shuffles(plan_text) == 1
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_count", plan_text)
    assert columns_read(plan_text) == [
        {"user_id", "platform", "event_type", "event_timestamp"}
    ]


def test_daily_actions_scans_silver_once_and_shuffles_by_user(stored_silver, plan):
    plan_text = plan(gold.daily_actions(stored_silver))
    assert columns_read(plan_text) == [{"user_id", "event_type", "event_date"}]
    assert "user_id" in re.findall(r"Exchange .*", plan_text)[-1]


def operators_from_scan_to_join(scan_index, plan_text):
    """Return the plan operators from the scan on line `scan_index` up to the join consuming it."""
    lines = plan_text.splitlines()
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            operators, depth = [*operators, line], indent
            if "Join" in line:
                return "\n".join(operators)
    pytest.fail(f"No join reads {lines[scan_index]}")


@pytest.mark.parametrize(
    "update",
    [
        incremental.update_sessions,
        incremental.update_daily_actions,
        incremental.update_daily_actions_in_any_order,
        incremental.update_visits,
        incremental.update_user_totals,
        incremental.update_cart_matches,
    ],
)
def test_incremental_update_does_not_shuffle_sort_or_hash_history(
    spark, warehouse, configure, plan, monkeypatch, update
):
    feed, plans = events.random_feed(seed=2), []
    update(warehouse, Delivery(0, events.bronze(spark, feed[:150])))

    def table_writer_spy(df, *args):
        plans.append(plan(df))
        return table_writer(df, *args)

    monkeypatch.setattr(deliveries, "table_writer", table_writer_spy)
    configure("spark.sql.shuffle.partitions", "11")
    update(warehouse, Delivery(1, events.bronze(spark, feed[150:])))
    operator_chains = [
        operators_from_scan_to_join(line_index, plan_text)
        for plan_text in plans
        for line_index, line in enumerate(plan_text.splitlines())
        if re.search(r"FileScan parquet \S+_log1", line)
    ]
    assert len(operator_chains) >= 2
    for chain in operator_chains:
        assert "Bucketed: true" in chain and not re.search(
            "Exchange|Sort|sha2", chain
        ), chain


@pytest.mark.parametrize(
    ("update", "table"),
    [
        (incremental.update_sessions, "gold_user_sessions"),
        (incremental.update_visits, "session_summaries"),
    ],
)
def test_changed_sessions_are_aggregated_within_buckets_without_shuffle(
    spark, warehouse, plan, monkeypatch, update, table
):
    plans = []

    def table_writer_spy(df, spec, *args):
        if spec.name == table:
            plans.append(plan(df))
        return table_writer(df, spec, *args)

    monkeypatch.setattr(deliveries, "table_writer", table_writer_spy)
    for batch_id in range(2):
        update(
            warehouse,
            Delivery(batch_id, events.bronze(spark, [Event(event_id=str(batch_id))])),
        )
    assert [count_shuffles(plan_text) for plan_text in plans] == [0, 0]


def test_date_filter_is_applied_before_deduplication(spark, awkward_data, plan):
    pre_shuffle_plan = plan(filter_by_date(spark, awkward_data)).rpartition("Exchange")[
        2
    ]
    assert re.search(rf"Filter .*{inputs.TODAY}", pre_shuffle_plan)


@pytest.mark.parametrize("excess_bytes", [0, 1])
def test_lookup_is_broadcast_only_within_size_limit(spark, plan, excess_bytes):
    lookup_df = joins.broadcast_if_small(
        spark.range(5), joins.MAX_BROADCAST_BYTES + excess_bytes
    )
    assert ("Broadcast" in plan(spark.range(9).join(lookup_df, "id"))) == (
        excess_bytes == 0
    )


def test_single_user_burst_does_not_skew_partitions_or_buckets(
    spark, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_events = [
        Event("shared", event_date=TEN_AM, event_id=str(i)) for i in range(4_000)
    ]
    counts_df = events.silver(spark, burst_events).groupBy(spark_partition_id()).count()
    assert counts_df.agg(F.max("count")).first()[0] < len(burst_events) / 6
    merged_df = merge_silver(warehouse, Delivery(0, events.bronze(spark, burst_events)))
    counts_df = merged_df.groupBy(input_file_name()).count()
    assert counts_df.agg(F.max("count")).first()[0] < len(burst_events) / 6
