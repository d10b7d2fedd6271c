"""Read and write the landing zone: JSON event files delivered in numbered batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from clickmill.functions.batches import batch_name
from clickmill.sources import files, json_records
from clickmill.sources.archive import original_path
from clickmill.sources.warehouse import UNLIMITED_FILE_AGE_OPTIONS, to_ddl_schema
from clickmill.tables import EVENT_FIELDS

FILES_PER_MICRO_BATCH = 20
BATCHES_PER_RUN = 100


def read_events(
    spark: SparkSession, landing_path: str, multiline: bool = False
) -> DataFrame:
    """Read all landing zone records using the raw table's schema.

    Parsing is permissive, with no schema inference: unknown fields are ignored, a value of the
    wrong type becomes null, and a malformed record becomes a row of nulls. Files contain JSON
    Lines or, with `multiline`, one document each: an object or an array of objects.
    """
    return _parse_raw_events(
        spark.read.format("text").load(landing_path, **_reader_options(multiline)),
        multiline,
    )


def stream_events(
    spark: SparkSession,
    landing_path: str,
    multiline: bool = False,
    files_per_batch: int | None = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Like `read_events`, but stream new files, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.format("text").options(
        **_reader_options(multiline), **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_raw_events(reader.load(landing_path), multiline)


def write_batches(events: DataFrame, landing_path: str) -> None:
    """Write events as one JSON Lines folder per `file_index`, in a single distributed write.

    Rewriting a batch overwrites only its own partition. A large batch is split across several
    tasks and files. JSON stores `generation_time` with millisecond precision.
    """
    (
        events.select(*EVENT_FIELDS, batch_name(col("file_index")).alias("batch_name"))
        .hint("rebalance", "batch_name")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", timeZone="UTC")
        .partitionBy("batch_name")
        .json(landing_path)
    )


def append_batches(
    events: DataFrame,
    landing_path: str,
    start_index: int,
    max_batches: int = BATCHES_PER_RUN,
) -> None:
    """Write events as up to `max_batches` new batches, numbered from `start_index`.

    Records from the same source batch stay together, with `file_index` set to the new number.
    """
    batch_offset = pmod(coalesce("file_index", lit(0)), lit(max_batches)).cast("bigint")
    write_batches(
        events.withColumn("file_index", batch_offset + start_index), landing_path
    )


def read_batches(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the output of `write_batches`, including each record's `batch_name`."""
    return spark.read.schema(
        to_ddl_schema({**EVENT_FIELDS, "batch_name": "string"})
    ).json(landing_path)


def list_entries(spark: SparkSession, landing_path: str) -> DataFrame:
    """List a landing zone's top-level files and non-empty folders. Folder names end in `/`.

    Paths use the same format as the raw table's `source_filename`. Folders written by
    `write_batches` are named after their batch, without Spark's `batch_name=` partition prefix.
    """
    root = files.qualify_path(spark, landing_path).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    entry_pattern = f"^(([^/]*/){{{root.count('/')}}})[^/]*/?"
    entry_path = col("entry_path")
    landing_root = col("landing_root")
    entry_name = regexp_replace(
        substr(entry_path, length(landing_root) + 1), "^batch_name=", ""
    )
    return (
        files_df.groupBy(
            regexp_extract("_metadata.file_path", entry_pattern, 0).alias("entry_path")
        )
        .agg(
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("modified_at"),
        )
        .withColumn("landing_root", regexp_extract(entry_path, entry_pattern, 1))
        .select(
            entry_path,
            landing_root,
            entry_name.alias("entry_name"),
            when(entry_path.endswith("/"), 0)
            .otherwise(col("bytes"))
            .alias("size_bytes"),
            "modified_at",
        )
    )


def _reader_options(multiline: bool) -> dict[str, bool | str]:
    # Batches are subfolders, so their files are silently skipped without recursiveFileLookup.
    return {"recursiveFileLookup": True, "wholetext": multiline, "lineSep": "\n"}


def _parse_raw_events(text_df: DataFrame, multiline: bool) -> DataFrame:
    text = col("value")
    if multiline:
        records = json_records.parse_document(regexp_replace(text, "\\A\ufeff", ""))
    else:
        records = array(json_records.parse_line(text))
    path = original_path(col("_metadata.file_path")).alias("source_filename")
    non_blank_df = text_df.filter(json_records.has_content(text))
    parsed_df = non_blank_df.select(explode(records).alias("record"), path)
    return parsed_df.select(
        *json_records.event_fields(col("record")), "source_filename"
    )
