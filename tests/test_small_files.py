"""Tests for the overhead of landing and loading many small files, using synthetic data."""

from __future__ import annotations

from pathlib import Path

from pyspark import TaskContext

from clickmill.queries.ingest import json_multiline_scan
from clickmill.session import LISTING_SETTING, get_shuffle_partitions
from clickmill.sources import deliveries, landing
from clickmill.sources.warehouse import StreamTable
from clickmill.streaming.ingest import load_backlog, load_raw
from clickmill.tables import RAW_EVENTS
from tests.frames import collect_tuples


def test_micro_batch_listing_does_not_launch_one_task_per_file(
    spark, warehouse, job_settings, configure
):
    configure(LISTING_SETTING, "1")
    spark.conf.unset(LISTING_SETTING)
    sc = spark.sparkContext
    path = job_settings.landing_path
    file_count = 40 * sc.defaultParallelism
    for file_id in range(file_count):
        Path(path, f"{file_id}.json").write_text("{}")

    def count_launched_tasks() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .first()
        )

    initial_task_count = count_launched_tasks()
    load_raw(
        warehouse,
        landing.stream_events(spark, path, multiline=True, files_per_batch=None),
    )
    assert count_launched_tasks() - initial_task_count < file_count / 2
    assert StreamTable(warehouse, RAW_EVENTS).read().count() == file_count
    assert spark.conf.get(LISTING_SETTING, None) is None


def test_backlog_is_written_once_and_compacted_by_next_load(
    spark, warehouse, job_settings, monkeypatch
):
    monkeypatch.setattr(deliveries, "FOLD_AFTER_DELIVERIES", 2)
    table = deliveries.DeliveryTable(warehouse, RAW_EVENTS)
    path = job_settings.landing_path

    def write_and_load_files(*file_ids: int) -> list[tuple]:
        for file_id in file_ids:
            Path(path, f"{file_id}.json").write_text("{}")
        batches_df = load_backlog(
            warehouse, landing.stream_events(spark, path, files_per_batch=1)
        )
        return sorted(collect_tuples(batches_df, "micro_batch", "row_count"))

    assert write_and_load_files(0, 1, 2) == [(batch_id, 1) for batch_id in range(3)]
    assert table.superseded_folders() == []
    assert write_and_load_files(3) == [(batch_id, 1) for batch_id in range(4)]
    assert len(table.live_folders()) == 2


def test_json_scan_partition_count_does_not_scale_with_file_count(spark, tmp_path):
    docs_df = spark.range(400).selectExpr(
        "concat('/', id) AS file_path", "'{}' AS body"
    )
    docs_df.write.parquet(str(tmp_path / "landing_documents.parquet"))
    scan_df = json_multiline_scan(spark, str(tmp_path))
    assert scan_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)
    assert sorted(collect_tuples(scan_df, "source_filename")) == sorted(
        collect_tuples(docs_df, "file_path")
    )
