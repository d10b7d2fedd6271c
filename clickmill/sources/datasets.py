"""Input tables for the named queries, each a Parquet file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.warehouse import UNLIMITED_FILE_AGE_OPTIONS
from clickmill.tables import RAW_EVENTS

SCHEMAS = {
    # Raw records: parsed, but not validated.
    "delivered_events": RAW_EVENTS.schema,
    # Archived JSON Lines files, one row per line.
    "landing_lines": "file_path string, line_no bigint, line_text string",
    # Archived files that each hold one JSON document.
    "landing_documents": "file_path string, body string",
    # Landing zone directory listings.
    "landing_entries": (
        "entry_path string, landing_root string, entry_name string, size_bytes bigint, "
        "modified_at timestamp"
    ),
    # Direct group memberships in the account directory.
    "group_members": "member_name string, member_kind string, group_name string",
    # Dashboard page loads.
    "dashboard_requests": (
        "request_id bigint, reader_name string, requested_at timestamp, selected_date date, "
        "platform_chosen boolean, selected_platform string"
    ),
    # Data erasure requests from visitors.
    "erasure_requests": "request_id bigint, user_id string, requested_at timestamp",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
