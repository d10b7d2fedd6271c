"""Compact a table's small files, such as streaming output, into fewer, evenly sized files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmill.sources.warehouse import TARGET_FILE_BYTES, SnapshotTable, StreamTable


def compact(
    source: SnapshotTable | StreamTable,
    target: SnapshotTable,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact `source` into a new version of `target`, which may be the same table.

    The old files stay readable throughout. Round-robin partitioning avoids skew by user or date.
    If the rows compress much worse than before, the write is repeated with more partitions.
    """
    if target.spec.partition_by:
        raise ValueError(
            f"{target.name} is partitioned, so each refresh sizes its files already"
        )
    source_df = source.read()
    file_count = max(1, math.ceil(get_file_size_stats(source).total / file_bytes))
    while True:
        compacted_df = target.replace(source_df.repartition(file_count))
        file_stats = get_file_size_stats(target)
        if file_stats.largest <= 2 * file_bytes or file_count >= compacted_df.count():
            return compacted_df
        file_count = math.ceil(file_count * file_stats.largest / file_bytes)


def get_file_size_stats(table: SnapshotTable | StreamTable) -> Row:
    """Return a table's file count (`files`) and its `total` and `largest` file sizes in bytes."""
    reader = table.warehouse.spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    stats_df = reader.load(table.folder).agg(
        count("*").alias("files"),
        F.sum("length").alias("total"),
        F.max("length").alias("largest"),
    )
    return stats_df.fillna(0).first()
