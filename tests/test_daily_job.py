"""Tests for the daily job and its CLI, with new files landing between runs."""

from __future__ import annotations

import gzip
import json
import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from clickmill import cli
from clickmill.jobs.daily import DailyJob, JobSettings
from clickmill.jobs.land import land_new_batches
from clickmill.jobs.run_log import receive_changes
from clickmill.plans import gold, runs
from clickmill.plans.landing_audits import backlog
from clickmill.plans.layers import TimeRange
from clickmill.sources.landing import list_entries
from clickmill.streaming.ingest import start_raw
from tests import events
from tests.daily_runs import write_landing_batch, run
from tests.events import LOADED_AT, MORNING_EVENTS, TEN_AM, Event
from tests.frames import assert_same_rows, collect_tuples


@pytest.mark.parametrize("incremental", [False, True])
def test_late_events_update_gold_and_redeliveries_are_deduplicated(
    spark, job_settings, morning_silver, incremental
):
    settings = replace(job_settings, incremental=incremental)
    assert run(spark, settings).sessions.read().count() == 0

    write_landing_batch(settings, "0000", MORNING_EVENTS[:2] + MORNING_EVENTS[3:])
    statuses = collect_tuples(
        run(spark, settings, day=1).sessions.read(), "session_status"
    )
    assert statuses == [("passive",)] * 5

    # A file copied into the landing zone may retain an old modification time.
    os.utime(
        write_landing_batch(settings, "0001", [MORNING_EVENTS[2]]), (TEN_AM, TEN_AM)
    )
    complete_tables = run(spark, settings, day=2).tables()
    assert_same_rows(
        complete_tables["gold_user_sessions"], gold.user_sessions(morning_silver)
    )
    assert_same_rows(
        complete_tables["gold_daily_actions"], gold.daily_actions(morning_silver)
    )

    write_landing_batch(
        settings,
        "0002",
        [row._replace(platform="app", file_index=-1) for row in MORNING_EVENTS],
    )
    run(spark, settings, day=3)
    noop_run = run(spark, settings, day=4)
    assert_same_rows(
        runs.compare_states(complete_tables, noop_run.tables()),
        [
            ("raw_events", 15, 30, 15),
            ("bronze_events", 12, 24, 12),
            ("silver_events", 8, 8, 8),
            ("gold_user_sessions", 5, 5, 5),
            ("gold_daily_actions", 5, 5, 5),
        ],
    )
    restricted_df = spark.table(noop_run.warehouse.name_of("silver_events_restricted"))
    assert collect_tuples(restricted_df, "event_id") == [("REDACTED",)] * 8


def test_micro_batches_respect_the_file_limit(spark, job_settings):
    for batch_index in range(5):
        write_landing_batch(job_settings, batch_index, [Event()])
    job = DailyJob(spark, replace(job_settings, files_per_batch=2))
    query = start_raw(job.warehouse, job.landed_files())
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]


def test_failed_ingestion_stops_job_and_restart_adds_no_duplicates(spark, job_settings):
    settings = replace(job_settings, files_per_batch=1)
    os.utime(write_landing_batch(settings, "0000", MORNING_EVENTS), (TEN_AM, TEN_AM))
    # Simulate a corrupt file: it has a .gz extension but is not valid gzip.
    corrupt_file = Path(settings.landing_path, "events_batch_0001.json.gz")
    corrupt_file.write_text("no gzip")

    job = DailyJob(spark, settings)
    with pytest.raises(Exception, match="events_batch_0001"):
        job.run()
    assert job.raw.read().count() == len(MORNING_EVENTS)
    assert job.silver.versions() == []

    # A task that fails after writing leaves an orphan file that no micro-batch has committed.
    table_dir = Path(settings.location, "raw_events")
    (table_dir / "part-orphan.parquet").write_bytes(
        next(table_dir.glob("*.parquet")).read_bytes()
    )
    corrupt_file.write_bytes(gzip.compress(json.dumps(Event("u9")._asdict()).encode()))
    row_counts = [df.count() for df in run(spark, settings).tables().values()]
    assert row_counts == [16, 13, 9, 6, 5]


def test_optional_time_rule_excludes_out_of_range_events_from_bronze(
    spark, job_settings
):
    write_landing_batch(
        job_settings,
        "0000",
        [Event(event_date=TEN_AM + offset) for offset in (-1, 0, 59, 60)],
    )
    job = DailyJob(
        spark, replace(job_settings, allowed_times=TimeRange(TEN_AM, TEN_AM + 60))
    )
    job.run()
    assert ("event_date_in_range", 2) in collect_tuples(
        job.rule_log.read(), "rule_name", "failed_rows"
    )
    assert_same_rows(
        job.bronze.read().select("event_date"), [(TEN_AM,), (TEN_AM + 59,)]
    )


@pytest.mark.parametrize("incremental", [False, True])
def test_runs_log_rule_metrics_publish_changes_and_compact_files(
    spark, job_settings, incremental
):
    options = {"files_per_batch": 1, "bytes_per_batch": 1, "file_bytes": 1 << 20}
    settings = replace(
        job_settings, incremental=incremental, publish_changes=True, **options
    )
    write_landing_batch(settings, "0000", [*MORNING_EVENTS, Event(None, action=None)])
    first_run = run(spark, settings)
    receive_changes(first_run.warehouse, "consumer")
    snapshots = [(first_run.raw.read(), first_run.bronze.read())]

    write_landing_batch(settings, "0001", MORNING_EVENTS)
    # If a run stops after ingestion, the next run counts its rows.
    DailyJob(spark, replace(settings, clock=LOADED_AT + timedelta(hours=1))).ingest()
    write_landing_batch(settings, "0002", [Event("u9"), Event("u9", uri=None)])
    job = run(spark, settings, day=1)

    expected_counts = {
        ("bronze", "user_id_not_null"): [(14, 2, 14, 2), (16, 1, 30, 3)],
        ("bronze", "action_not_null"): [(14, 2, 14, 2), (16, 1, 30, 3)],
        ("bronze", "event_date_exists"): [(15, 1, 15, 1), (16, 1, 31, 2)],
        ("silver", "valid_action"): [(10, 1, 10, 1), (2, 0, 12, 1)],
        ("silver", "event_id_not_null"): [(10, 1, 10, 1), (2, 0, 12, 1)],
        ("silver", "uri_not_null"): [(10, 1, 10, 1), (1, 1, 11, 2)],
    }
    assert_same_rows(
        job.rule_log.read(),
        [
            (day + 1, LOADED_AT + timedelta(day), *rule, *counts)
            for rule, counts_by_run in expected_counts.items()
            for day, counts in enumerate(counts_by_run)
        ],
    )
    for _ in range(2):
        changes_df = receive_changes(job.warehouse, "consumer").read()
        assert_same_rows(
            changes_df.select("published_as", "change_type", "row_hash"),
            job.silver.read().selectExpr(
                "bigint(day(load_date))", "'insert'", "row_hash"
            ),
        )

    for table in (job.bronze, job.sessions, job.daily):
        assert len(table.read().inputFiles()) == 1
    snapshots.append((job.raw.read(), job.bronze.read()))
    assert_same_rows(
        runs.ingest_log(snapshots), [(1, 1, 16, 12, 16, 12), (2, 2, 17, 14, 33, 26)]
    )
    daily_counts_df = runs.with_bronze_row_counts(job.daily.read(), job.bronze.read())
    assert ("click", 3, 10) in collect_tuples(
        daily_counts_df, "event_type", "event_count", "bronze_rows"
    )
    totals_df = (
        runs.rows_per_day(job.tables())
        .groupBy("table_name")
        .sum("row_count", "event_count")
    )
    assert sorted(row[1:] for row in collect_tuples(totals_df)) == [
        (5, 9),
        (6, 9),
        (9, 9),
        (26, 26),
    ]


def test_full_refresh_drops_rows_from_deleted_files_and_incremental_runs_resume(
    spark, job_settings
):
    settings = replace(job_settings, incremental=True)
    write_landing_batch(settings, "0000", [Event("kept")])
    bad_batch_file = write_landing_batch(settings, "0001", [Event("bad")])
    job = DailyJob(spark, settings)
    job.run()
    bad_batch_file.unlink()

    job.warehouse.start_afresh(job.raw.spec)
    assert spark.table(job.sessions.name).count() == 2
    DailyJob(spark, settings).run(full_refresh=True)
    write_landing_batch(settings, "0002", [Event("later")])
    DailyJob(spark, settings).run()
    for table in (job.raw, job.bronze, job.silver, job.sessions):
        assert sorted(collect_tuples(spark.table(table.name), "user_id")) == [
            ("kept",),
            ("later",),
        ]


def test_backlog_audit_reports_status_of_each_landed_batch(
    spark, job_settings, tmp_path
):
    landing_dir = tmp_path / "a zone"
    job = DailyJob(spark, replace(job_settings, landing_path=str(landing_dir)))
    land_new_batches(
        events.raw(spark, [Event(file_index=0), Event(file_index=1)]), str(landing_dir)
    )
    job.ingest()
    land_new_batches(events.raw(spark, [Event()]), str(landing_dir))
    for expired_file in landing_dir.glob("*0000.json/part-*"):
        expired_file.unlink()
    audit_df = backlog(list_entries(spark, str(landing_dir)), job.raw.read()).orderBy(
        "batch_folder"
    )
    assert collect_tuples(audit_df, "status") == [("gone",), ("loaded",), ("waiting",)]


@pytest.mark.parametrize("environment", ["dev", "prod"])
def test_example_settings_are_valid(environment):
    example_path = Path(__file__).parents[1] / "conf" / f"{environment}.toml"
    assert JobSettings.from_file(str(example_path)).incremental == (
        environment == "prod"
    )


@pytest.fixture
def settings_file(job_settings, tmp_path):
    path = tmp_path / "job.toml"
    path.write_text(f"""
        landing_path = '{job_settings.landing_path}'
        namespace = '{job_settings.namespace}'
        location = '{job_settings.location}'
        clock = 2024-04-01T00:00:00
        allowed_times = {{ start = 0, end = 2000000000 }}
        """)
    return str(path)


def test_settings_are_read_from_a_file(job_settings, settings_file):
    expected = replace(job_settings, allowed_times=TimeRange(0, 2_000_000_000))
    assert JobSettings.from_file(settings_file) == expected


def test_cli_commands_land_load_validate_and_report(
    spark, settings_file, tmp_path, capsys
):
    events.raw(spark, MORNING_EVENTS).write.parquet(str(tmp_path / "events"))
    cli.main(["land", settings_file, str(tmp_path / "events")])
    for command in ("daily", "reconcile", "quarantine"):
        cli.main([command, settings_file])

    job = DailyJob(spark, JobSettings.from_file(settings_file))
    uncompacted_df = job.bronze.read()
    cli.main(["compact", settings_file])
    assert_same_rows(spark.table(job.bronze.name), uncompacted_df)
    assert len(job.bronze.read().inputFiles()) == 1 < len(uncompacted_df.inputFiles())
    assert spark.table(job.warehouse.name_of("quarantined_events")).count() == 6

    cli.main(["report", settings_file, "rejected_action_spellings"])
    assert "Click" in capsys.readouterr().out
    cli.main(["rules", settings_file])
    assert "valid_action" in capsys.readouterr().out

    output_path = str(tmp_path / "widgets")
    cli.main(
        [
            "dashboard",
            settings_file,
            "--today=2024-01-04",
            "--platform",
            "--output",
            output_path,
        ]
    )
    dashboard_rows = collect_tuples(spark.read.parquet(output_path))
    assert {day for _, day, _, _ in dashboard_rows} == {None, date(2024, 1, 2)}
    assert ("purchase_rate", None, None, 0.0) in dashboard_rows

    job.daily.replace(job.daily.read().limit(1))
    with pytest.raises(SystemExit, match="layers disagree"):
        cli.main(["reconcile", settings_file])
    for command in ("daily", "reconcile", "superseded"):
        cli.main([command, settings_file])
    superseded_paths = (
        capsys.readouterr().out.replace(f"{job.warehouse.location}/", "").split()
    )
    table_versions = [path.partition("/through")[0] for path in superseded_paths]
    assert table_versions == ["bronze_events/log=00000001", "gold_daily_actions/v1"]


def test_named_queries_can_be_listed_and_run(spark, awkward_data, capsys):
    cli.main(["queries"])
    assert "\nnext_batch_index: The next free batch number" in capsys.readouterr().out
    cli.main(["query", "next_batch_index", awkward_data])
    assert "1000000000000000000" in capsys.readouterr().out


def test_a_misspelled_setting_is_reported(tmp_path, capsys):
    (tmp_path / "job.toml").write_text("landing = '/data'")
    with pytest.raises(SystemExit):
        cli.main(["daily", str(tmp_path / "job.toml")])
    assert "'landing'" in capsys.readouterr().err
