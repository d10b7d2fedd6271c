"""Restore landing zone files from an archive table so that they can be reloaded.

Spark chooses its own output file names, so each archived file is written under
`batch_folder=@<its folder>/landed_as=@<its name>`. Both values are escaped to prevent path
traversal and to stop them being treated as hidden files. The `@` prefix allows empty values.

The top-level partitions are a few `shelf` shards, each written by one task. Spark needs one rename
per top-level folder to commit and one task per folder to list, so neither grows with file count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    pmod,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from clickmill.functions.batches import file_name, parent_folder
from clickmill.session import get_shuffle_partitions

LINES_PER_CHUNK = 250_000

# Spark lists up to 32 folders on the driver; above that, listing runs on the executors.
MIN_WRITE_PARTITIONS = 64

_PATH_COLUMNS = ("batch_folder", "landed_as")
_FOLDER_MARK, _NAME_MARK = (f"/{name}=@" for name in _PATH_COLUMNS)


def restore_lines(
    lines: DataFrame, landing_path: str, lines_per_chunk: int | None = LINES_PER_CHUNK
) -> None:
    """Restore rows of `file_path`, `line_no` and `line_text` as JSON Lines files.

    Large files are split into chunks written by several tasks; every chunk keeps the original
    path. Pass `None` as `lines_per_chunk` to restore each archived file as exactly one file.
    """
    chunk_id = floor(col("line_no") / lines_per_chunk) if lines_per_chunk else lit(0)
    sorted_df = _repartition_for_write(lines, chunk_id).sortWithinPartitions(
        "shelf", *_PATH_COLUMNS, "line_no"
    )
    _write_landing_files(sorted_df, "line_text", landing_path)


def restore_documents(documents: DataFrame, landing_path: str) -> None:
    """Restore each row of `file_path` and `body` as a separate file."""
    _write_landing_files(
        _repartition_for_write(documents, lit(0)), "body", landing_path
    )


def original_path(file_uri: Column) -> Column:
    """Return the original path of a restored file. Other URIs are returned unchanged."""
    uri_suffix = substring_index(file_uri, _FOLDER_MARK, -1)
    escaped_path = substring_index(replace(uri_suffix, lit(_NAME_MARK)), "/", 1)
    path = try_url_decode(replace(escaped_path, lit("~"), lit("%")))
    return when(file_uri.contains(_NAME_MARK), path).otherwise(file_uri)


def _repartition_for_write(df: DataFrame, chunk_id: Column) -> DataFrame:
    num_shards = max(get_shuffle_partitions(df.sparkSession), MIN_WRITE_PARTITIONS)
    shard_id = pmod(xxhash64("file_path", chunk_id), lit(num_shards)).cast("int")
    return _with_path_columns(
        df.withColumn("shelf", shard_id).repartitionById(num_shards, "shelf")
    )


def _with_path_columns(df: DataFrame) -> DataFrame:
    def escape(text: Column) -> Column:
        # URL-encode with ~ instead of %, which partition paths and URIs would each escape again.
        encoded = replace(url_encode(text), lit("*"), lit("%2A"))
        return concat(lit("@"), replace(encoded, lit("%"), lit("~")))

    path = col("file_path")
    partition_values = (escape(parent_folder(path)), escape(file_name(path)))
    return df.withColumns(dict(zip(_PATH_COLUMNS, partition_values)))


def _write_landing_files(df: DataFrame, text_col: str, landing_path: str) -> None:
    partition_cols = ("shelf", *_PATH_COLUMNS)
    df.select(text_col, *partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).text(landing_path)
