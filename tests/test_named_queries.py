"""Run every named query on the sample data with edge-case rows added."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from clickmill.queries.inputs import LAYERS_SQL
from clickmill.session import LOCAL_TUNING
from clickmill.sources.landing import FILES_PER_MICRO_BATCH
from clickmill.tables import SILVER_CONTENT
from tests.cross_check import (
    QUERIES,
    SQL,
    assert_matches_sql,
    to_comparable_rows,
    run_sql,
    running,
)

SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "NestedLoopJoin",
)


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of every intermediate write, and fail on any RDD conversion."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_write))
        patch.setattr(
            df_class, "rdd", property(lambda df: pytest.fail("Rows go through Python"))
        )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_data, written_plans):
    """Yield a future for each query referenced by a selected test's `name` parameter."""
    selected = [item for item in request.session.items if item.module is request.module]
    parametrized = (item for item in selected if hasattr(item, "callspec"))
    names = dict.fromkeys(item.callspec.params["name"] for item in parametrized)
    with running(
        spark, {name: QUERIES[name] for name in names}, awkward_data
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(outcomes, awkward_data, name):
    rows = outcomes[name].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, SQL[name], awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_python_udfs_and_non_equi_joins(outcomes, name):
    plan = outcomes[name].result().plan
    for op in SLOW_OPERATORS:
        assert op not in plan


@pytest.mark.parametrize("name", ["stream_silver_dedup"])
def test_streaming_deduplication_keeps_one_input_row_per_event(
    outcomes, awkward_data, name
):
    rows = outcomes[name].result().rows
    hashes_sql = f"{LAYERS_SQL} SELECT row_hash FROM silver"
    assert_matches_sql(rows.select(["row_hash"]), hashes_sql, awkward_data)
    inputs = run_sql(
        f"{LAYERS_SQL} SELECT {', '.join(SILVER_CONTENT)} FROM copies", awkward_data
    )
    assert set(to_comparable_rows(rows)) <= set(to_comparable_rows(inputs))


@pytest.mark.parametrize("name", ["rate_limited_ingest"])
def test_backlog_is_loaded_once_in_full_micro_batches(outcomes, awkward_data, name):
    rows = outcomes[name].result().rows
    line_counts_sql = r"""
        SELECT file_path AS source_filename, count(*) AS row_count
        FROM landing_lines WHERE regexp_matches(line_text, '\S') GROUP BY ALL"""
    assert_matches_sql(rows.drop_columns("micro_batch"), line_counts_sql, awkward_data)

    file_count = run_sql(
        "SELECT DISTINCT file_path FROM landing_lines", awkward_data
    ).num_rows
    files_per_batch = Counter(rows["micro_batch"].to_pylist())
    assert max(files_per_batch.values()) <= FILES_PER_MICRO_BATCH
    assert max(files_per_batch) < math.ceil(file_count / FILES_PER_MICRO_BATCH)


def test_write_plans_avoid_python_udfs_and_non_equi_joins(outcomes, written_plans):
    for future in outcomes.values():
        future.result()
    assert len(written_plans) >= len(outcomes) // 2
    assert [
        op for op in SLOW_OPERATORS if any(op in plan for plan in written_plans)
    ] == []


def test_query_changes_only_time_zone_config(spark, awkward_data):
    session = spark.newSession()
    for setting in LOCAL_TUNING:
        session.conf.unset(setting)
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    QUERIES["silver_events"](session, awkward_data)
    assert session.conf.getAll == {**original_conf, "spark.sql.session.timeZone": "UTC"}
