"""Tests for table read consistency across overwrites, retries, failed writes and compaction."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from clickmill import session
from clickmill.jobs import compaction, refresh
from clickmill.jobs.quarantine import ACCEPTED_EVENTS, quarantine_rows
from clickmill.queries.inputs import scratch_namespace
from clickmill.sources import deliveries, files
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.sources.files import temporary_folder
from clickmill.sources.warehouse import SnapshotTable, TableSpec, Warehouse
from tests import events
from tests.events import Event
from tests.frames import assert_same_rows, make_df, collect_tuples

SCORES = TableSpec(
    "scores", {"k": "string", "v": "bigint"}, "Each key's score", "gold", key=("k",)
)


@pytest.fixture
def scores(spark):
    return lambda *rows: make_df(spark, SCORES.schema, rows)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after other tasks have written their files."""
    value = when(col("id") < 99, col("id")).otherwise(raise_error(lit("task lost")))
    return spark.range(100, numPartitions=4).select(
        lit("lost").alias("k"), value.alias("v")
    )


def description(spark, table_name):
    properties = dict(collect_tuples(spark.sql(f"SHOW TBLPROPERTIES {table_name}")))
    return spark.catalog.getTable(table_name).description, properties["quality"]


def test_refresh_replaces_rows_and_preserves_metadata_and_open_readers(
    spark, warehouse, scores
):
    table = SnapshotTable(warehouse, SCORES)
    old_snapshot_df = table.replace(scores(("a", 1)))
    table.replace(scores(("b", 2)))
    assert collect_tuples(spark.table(table.name)) == [("b", 2)]
    assert collect_tuples(old_snapshot_df) == [("a", 1)]
    assert description(spark, table.name) == ("Each key's score", "gold")


def test_failed_refresh_leaves_table_unchanged(warehouse, scores, failing):
    table = SnapshotTable(warehouse, SCORES)
    table.replace(scores(("a", 1)))
    with pytest.raises(Exception, match="task lost"):
        table.replace(failing)
    assert collect_tuples(table.read()) == [("a", 1)]
    assert collect_tuples(table.replace(scores())) == []
    assert len(table.versions()) == 2
    assert table.folder not in table.superseded_folders(keep=1)


def test_append_is_atomic_and_idempotent(spark, warehouse, scores, failing):
    table = DeliveryTable(warehouse, SCORES)
    table.append(scores(("a", 1)), 1)
    with pytest.raises(Exception, match="task lost"):
        table.append(failing, 2)
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.table(table.name))
        == [("a", 1)]
    )

    for _ in range(2):
        table.append(scores(("b", 2)), 2)
    assert_same_rows(spark.table(table.name), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="already past"):
        table.append(scores(("c", 3)), 0)


def test_file_count_and_listings_stay_bounded_across_batches(
    spark, warehouse, scores, monkeypatch
):
    table = DeliveryTable(warehouse, SCORES)
    listing_sizes = []
    original_glob = files.glob

    def glob_spy(*args):
        listing_sizes.append(len(matches := original_glob(*args)))
        return matches

    monkeypatch.setattr(files, "glob", glob_spy)
    for batch_id in [*range(100), 5]:
        table.append(scores(("a", batch_id)), batch_id)
    assert max(listing_sizes) <= deliveries.FOLD_AFTER_DELIVERIES
    assert len(table.read().inputFiles()) <= deliveries.FOLD_AFTER_DELIVERIES
    assert_same_rows(
        spark.table(table.name), [("a", batch_id) for batch_id in range(100)]
    )
    assert collect_tuples(table.read_delivery(5)) == [("a", 5)]
    assert_same_rows(table.history(after=60), [("a", i, i) for i in range(61, 100)])


@pytest.mark.parametrize("bucket_by", [(), ("k",)])
def test_compaction_skips_large_files_and_preserves_tombstones(
    spark, warehouse, scores, bucket_by
):
    table = UpsertTable(warehouse, replace(SCORES, bucket_by=bucket_by))
    table.upsert(
        spark.range(50_000).selectExpr("string(id) AS k", "xxhash64(id) AS v"), 0
    )
    large_file_folders = table.live_folders()
    for batch_id in (1, 2, 3):
        table.upsert(
            scores((str(batch_id), 0), ("9", batch_id)), batch_id, delete_if="v = 0"
        )
        table.fold(file_bytes=100_000)
    assert table.live_folders()[:-1] == large_file_folders
    assert table.read().count() == spark.table(table.name).count() == 49_997
    if bucket_by:
        assert collect_tuples(
            table.matching(scores(("1", 0), ("9", 0)), 3), "k", "v"
        ) == [("9", 3)]


def test_upserts_write_only_changes_and_preserve_history(spark, warehouse, scores):
    table = UpsertTable(warehouse, SCORES)
    before = [("same", 1), ("gone", 2), (None, 3)]
    after = [("same", 1), (None, None), ("new", 4)]
    table.upsert(scores(*before), 0)
    table.replace(table.read(), scores(*after), 1)
    assert table.read_delivery(1).count() == 3
    assert_same_rows(table.read(through=0), before)
    assert_same_rows(table.read(), after)
    assert_same_rows(spark.table(table.name), after)
    assert description(spark, table.name) == ("Each key's score", "gold")


def test_compaction_does_not_rewrite_large_appended_files(spark, warehouse):
    table = DeliveryTable(warehouse, SCORES)
    folders = []
    for batch_id in range(3):
        table.append(
            spark.range(5_000).selectExpr("'k' AS k", "xxhash64(id) AS v"), batch_id
        )
        table.fold(file_bytes=100_000)
        assert table.live_folders()[:-1] == folders
        folders = table.live_folders()
    assert len(table.read().inputFiles()) == 3
    assert spark.table(table.name).count() == 15_000


def test_first_bucketed_batch_needs_no_compaction(warehouse, scores):
    table = DeliveryTable(warehouse, replace(SCORES, bucket_by=("k",)))
    table.append(scores(("a", 1)), 0)
    table.fold()
    assert table.superseded_folders() == []
    table.append(scores(("a", 2)), 1)
    table.fold()
    assert len(table.live_folders()) == 1
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])


def test_upserts_are_auto_compacted_to_limit_read_cost(
    spark, warehouse, scores, monkeypatch
):
    monkeypatch.setattr(deliveries, "FOLD_AFTER_DELIVERIES", 2)
    table = UpsertTable(warehouse, SCORES)
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(scores(("a", batch_id)), batch_id)
    assert table.history().count() == 2
    assert len(table.superseded_folders()) == 4 and len(table.live_folders()) == 2
    assert collect_tuples(spark.table(table.name)) == [("a", 3)]
    assert collect_tuples(table.read(through=1)) == [("a", 1)]


def test_catalog_is_restored_from_warehouse_location(spark, warehouse, scores):
    snapshot_spec = replace(SCORES, partition_by=("k",))
    log_spec = replace(SCORES, name="log")
    SnapshotTable(warehouse, snapshot_spec).replace(scores(("a", 1), (None, 2)))
    DeliveryTable(warehouse, log_spec).append(scores(("a", 1)), 1)

    reopened = Warehouse(spark, scratch_namespace(), warehouse.location)
    DeliveryTable(reopened, log_spec).append(scores((None, 2)), 2)
    SnapshotTable(reopened, snapshot_spec).publish()
    for name in (snapshot_spec.name, log_spec.name):
        assert_same_rows(spark.table(reopened.name_of(name)), [("a", 1), (None, 2)])


def test_versions_stay_readable_when_partitioning_changes(spark, warehouse, scores):
    def open_table(*partition_columns):
        partitioning = {SCORES.name: partition_columns}
        reopened = Warehouse(
            spark, scratch_namespace(), warehouse.location, partitioning
        )
        return SnapshotTable(reopened, SCORES)

    rows = [("a", 1), (None, 2)]
    open_table().replace(scores(*rows))
    assert all(
        "/k=" in path for path in open_table("k").replace(scores(*rows)).inputFiles()
    )
    assert_same_rows(open_table("k").read_version(1), rows)
    assert_same_rows(open_table().read_version(2), rows)


def test_invalid_namespace_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, "two words", str(tmp_path))


def test_compaction_writes_few_evenly_sized_files_despite_hot_key(spark, warehouse):
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, expr("md5(string(id))")
    )
    df = spark.range(6_000, numPartitions=40).select(
        key.alias("k"), expr("id DIV 9 AS v")
    )
    table = SnapshotTable(warehouse, SCORES)
    fragmented_df = table.replace(df)
    assert_same_rows(compaction.compact(table, table, file_bytes=30_000), fragmented_df)
    size_stats = compaction.get_file_size_stats(table)
    assert 1 < size_stats.files < 10
    assert size_stats.largest <= 60_000


def test_change_feed_includes_unpublished_refresh(spark, warehouse):
    def rebuild_silver(*rows):
        refresh.refresh_silver(warehouse, events.bronze(spark, rows))

    def publish():
        changes_df = refresh.publish_silver_changes(warehouse)
        return collect_tuples(changes_df, "change_type", "user_id", "platform")

    rebuild_silver(Event("same"), Event("moved"), Event("gone"))
    assert_same_rows(
        publish(), [("insert", user, "web") for user in ("same", "moved", "gone")]
    )
    rebuild_silver(Event("same"), Event("moved"), Event("new"))
    rebuild_silver(Event("same"), Event("moved", None), Event("new"))
    expected = [
        ("delete", "gone", "web"),
        ("insert", "new", "web"),
        ("update_preimage", "moved", "web"),
        ("update_postimage", "moved", None),
    ]
    for _ in range(2):
        assert_same_rows(publish(), expected)


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse):
    rows = [
        *events.MORNING_EVENTS,
        Event(None, action=None, uri=None),
        Event(action="", uri=None),
    ] * 2
    rejected_df = quarantine_rows(warehouse, events.raw(spark, rows))
    accepted_df = SnapshotTable(warehouse, ACCEPTED_EVENTS).read()
    assert_same_rows(accepted_df.union(rejected_df.select(*accepted_df.columns)), rows)
    reasons = collect_tuples(rejected_df, "layer", "failed_rules")
    assert reasons.count(("bronze", "user_id_not_null,action_not_null")) == 2
    assert reasons.count(("silver", "valid_action,uri_not_null")) == 2


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_folder = Path(urlparse(session.get_shared_folder(spark)).path)
    for file_uri in session.stage(spark.range(3)).inputFiles():
        assert Path(urlparse(file_uri).path).is_relative_to(shared_folder)


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with temporary_folder(spark, str(tmp_path)) as folder:
        Path(folder, "rows").touch()
    assert list(tmp_path.iterdir()) == [tmp_path / "kept"]


def test_concurrent_jobs_all_finish_before_failure_is_raised(
    spark, warehouse, scores, failing
):
    table = SnapshotTable(warehouse, SCORES)
    with pytest.raises(Exception, match="task lost"):
        session.run_concurrently(
            spark, failing.collect, lambda: table.replace(scores(("a", 1)))
        )
    assert collect_tuples(table.read()) == [("a", 1)]


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.clickmill.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.make_scratch_folder(spark)


def test_free_name_does_not_drop_managed_table(spark, warehouse):
    table_name = warehouse.name_of("managed")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="managed table"):
        warehouse.free_name(table_name)
    assert spark.table(table_name).count() == 3


def test_multi_batch_append_updates_catalog_once(spark, warehouse, scores, monkeypatch):
    table = DeliveryTable(warehouse, SCORES)
    views = []
    create_view = warehouse.create_view
    monkeypatch.setattr(
        warehouse, "create_view", lambda *args: views.append(create_view(*args))
    )
    with table.appending() as append:
        for batch_id in (0, 1, 1, 2):
            append(scores(("a", batch_id)), batch_id)
    assert len(views) == 1
    assert_same_rows(spark.table(table.name), [("a", 0), ("a", 1), ("a", 2)])
