"""Tests that stored events compress to less than the size of their hex-encoded IDs."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, sha2

from clickmill.sources.warehouse import SnapshotTable, StreamTable
from clickmill.streaming.replay import replay
from clickmill.tables import RAW_EVENTS
from tests import events

ROWS, ID_BYTES = 20_000, 64


@pytest.fixture
def raw(spark):
    ids_df = spark.range(ROWS).select(
        sha2(col("id").cast("string"), 256).alias("event_id")
    )
    return ids_df.crossJoin(events.raw(spark, [events.Event()]).drop("event_id"))


def stored_bytes(table):
    return sum(
        part_file.stat().st_size
        for part_file in Path(urlparse(table.folder).path).glob("*.parquet")
    )


def test_snapshot_table_compresses_ids(warehouse, raw):
    table = SnapshotTable(warehouse, RAW_EVENTS)
    assert table.replace(raw).count() == ROWS
    assert 0 < stored_bytes(table) < 0.6 * ROWS * ID_BYTES


def test_stream_table_compresses_ids(warehouse, raw):
    table = StreamTable(warehouse, RAW_EVENTS)
    for stream_df in replay(raw, instalments=1):
        table.append(stream_df).awaitTermination()
    assert table.read().count() == ROWS
    assert 0 < stored_bytes(table) < 0.6 * ROWS * ID_BYTES
