"""Tests for user erasure from the daily job's tables and its effect on subsequent runs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmill import cli
from clickmill.jobs.daily import DailyJob
from clickmill.jobs.erasure import compute_erasure_stats, migrate_without_users
from clickmill.jobs.run_log import receive_changes
from clickmill.operators import joins
from clickmill.plans import gold
from clickmill.sources.exclusions import ExclusionList
from clickmill.sources.warehouse import StreamTable
from clickmill.streaming.ingest import start_raw
from tests import events
from tests.daily_runs import write_landing_batch, run
from tests.events import MORNING_EVENTS, TEN_AM, Event
from tests.frames import assert_same_rows, make_df

POST_ERASURE_EVENTS = [
    Event("u1", event_id="after the request"),
    Event("u2", None, TEN_AM + 400, event_id="new"),
]


def requests(spark, *user_ids):
    return make_df(spark, "user_id string", [(user_id,) for user_id in user_ids])


def users_in_files(directory):
    tables = (
        pq.ParquetFile(path).read() for path in Path(directory).rglob("*.parquet")
    )
    return {row.get("user_id") for table in tables for row in table.to_pylist()} - {
        None
    }


def assert_built_from(job, rows, without):
    """Assert that each catalog table matches a rebuild from `rows`, excluding users in `without`."""
    spark = job.warehouse.spark
    retained_rows = [row for row in rows if row.user_id not in without]
    silver_df = events.silver(spark, retained_rows)
    key_columns = ("user_id", "event_id", "platform")
    expected_tables = {
        "raw_events": events.raw(spark, retained_rows).select(*key_columns),
        "bronze_events": events.bronze(spark, retained_rows).select(*key_columns),
        "silver_events": silver_df.select(*key_columns),
        "gold_user_sessions": gold.user_sessions(silver_df),
        "gold_daily_actions": gold.daily_actions(silver_df),
    }
    job.raw.read()
    for name, expected_df in expected_tables.items():
        assert_same_rows(
            spark.table(job.warehouse.name_of(name)).select(*expected_df.columns),
            expected_df,
        )


@pytest.mark.parametrize("incremental", [False, True])
def test_later_runs_do_not_restore_erased_rows_or_add_duplicates(
    spark, job_settings, tmp_path, incremental
):
    settings = replace(job_settings, incremental=incremental, publish_changes=True)
    write_landing_batch(settings, "0000", MORNING_EVENTS)
    migrated_job = migrate_without_users(
        run(spark, settings), requests(spark, "u1"), str(tmp_path / "new")
    )
    assert_built_from(migrated_job, MORNING_EVENTS, without={"u1"})

    write_landing_batch(settings, "0001", POST_ERASURE_EVENTS)
    next_run = run(spark, migrated_job.settings, day=1)
    assert_built_from(next_run, MORNING_EVENTS + POST_ERASURE_EVENTS, without={"u1"})
    changes_df = receive_changes(next_run.warehouse, "consumer").read()
    assert_same_rows(
        changes_df.select("row_hash"), next_run.silver.read().select("row_hash")
    )

    next_run.run(full_refresh=True)
    assert_built_from(next_run, MORNING_EVENTS + POST_ERASURE_EVENTS, without={"u1"})
    assert users_in_files(tmp_path / "new") == {"u2", "u3"}
    assert "u1" in users_in_files(settings.location)


def test_interrupted_runs_and_erasures_preserve_other_users_rows(
    spark, job_settings, tmp_path
):
    write_landing_batch(job_settings, "0000", MORNING_EVENTS)
    job = DailyJob(spark, job_settings)
    start_raw(job.warehouse, job.landed_files()).awaitTermination()

    def raise_connection_error(*_):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StreamTable, "seed", raise_connection_error)
        migrate_without_users(job, requests(spark, "u1"), str(tmp_path / "abandoned"))
    assert users_in_files(tmp_path / "abandoned") == {"u2", "u3"}
    for invalid_target in (
        tmp_path / "abandoned",
        Path(job_settings.location, "inside"),
    ):
        with pytest.raises(ValueError, match="empty folder outside"):
            migrate_without_users(job, requests(spark, "u1"), str(invalid_target))

    first_migrated_job = migrate_without_users(
        job, requests(spark, "u1"), str(tmp_path / "once")
    )
    second_migrated_job = migrate_without_users(
        first_migrated_job, requests(spark, "u3", "unknown"), str(tmp_path / "twice")
    )
    write_landing_batch(job_settings, "0001", POST_ERASURE_EVENTS)
    second_migrated_job.run()
    assert_built_from(
        second_migrated_job, MORNING_EVENTS + POST_ERASURE_EVENTS, without={"u1", "u3"}
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_exclusion_matches_ids_exactly_with_either_join_strategy(
    spark, tmp_path, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    exclusions, empty_exclusions = (
        ExclusionList(spark, str(tmp_path / name), "user_id") for name in "ab"
    )
    exclusions.store(requests(spark, "u1", "u1", "", None), empty_exclusions)
    retained_df = exclusions.remove_from(
        requests(spark, "u1", "U1", "u1 ", "", None, None)
    )
    assert_same_rows(retained_df, requests(spark, "U1", "u1 ", None, None))
    assert join in retained_df._jdf.queryExecution().sparkPlan().toString()


def test_exclusion_list_over_broadcast_threshold_filters_stream(
    spark, job_settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    write_landing_batch(job_settings, "0000", MORNING_EVENTS)
    job = run(spark, job_settings)
    migrated_job = migrate_without_users(
        job, requests(spark, "u1"), str(tmp_path / "new")
    )
    write_landing_batch(job_settings, "0001", POST_ERASURE_EVENTS)
    assert_built_from(
        run(spark, migrated_job.settings, day=1),
        MORNING_EVENTS + POST_ERASURE_EVENTS,
        without={"u1"},
    )


def test_erasure_stats_are_zero_for_empty_tables(spark, morning_silver):
    empty_df = morning_silver.limit(0)
    stats_df = compute_erasure_stats(
        {"silver": empty_df, "daily": gold.daily_actions(empty_df)},
        requests(spark, "u1"),
    )
    counts_df = stats_df.select(
        "table_name", "rows", "users", "events", "requested_rows"
    )
    assert_same_rows(counts_df, [("silver", 0, 0, 0, 0), ("daily", 0, 0, 0, None)])


def test_erase_command_reports_stats_per_table(spark, job_settings, tmp_path):
    write_landing_batch(job_settings, "0000", MORNING_EVENTS)
    run(spark, job_settings)
    settings_path, requests_path, report_path = (
        tmp_path / name for name in ("job.toml", "requests", "proof")
    )
    keys = ("landing_path", "namespace", "location")
    settings_path.write_text(
        "".join(f'{key} = "{getattr(job_settings, key)}"\n' for key in keys)
    )
    requests(spark, "u1").write.parquet(str(requests_path))
    cli.main(
        [
            "erase",
            str(settings_path),
            str(requests_path),
            str(tmp_path / "new"),
            "--output",
            str(report_path),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(report_path)),
        [
            ("raw_events", 15, 8, 1, 0, 2, 8),
            ("bronze_events", 12, 5, 1, 0, 2, 5),
            ("silver_events", 8, 2, 1, 0, 1, 2),
            ("gold_user_sessions", 5, 2, 1, 0, 1, 2),
            ("gold_daily_actions", 5, 2, None, None, 2, 2),
        ],
    )
