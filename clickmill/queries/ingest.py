"""Ingestion queries that land archived files or delivered records and load them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.daily import DailyJob, JobSettings
from clickmill.jobs.land import land_new_batches
from clickmill.plans.landing_audits import batch_stats
from clickmill.queries import inputs
from clickmill.queries.inputs import BATCH_NUMBERS_SQL, DELIVERED_SQL, LAYERS_SQL
from clickmill.security.policies import Reader
from clickmill.session import make_scratch_folder, get_shuffle_partitions
from clickmill.sources import archive, landing
from clickmill.sources.warehouse import StreamTable
from clickmill.streaming.ingest import load_backlog, load_raw, start_bronze, start_raw
from clickmill.streaming.replay import replay
from clickmill.tables import BRONZE_EVENTS, RAW_EVENTS, USER_SESSIONS

# Extracts the raw columns from `record` (a JSON string or null) and its source `file_path`.
RECORD_FIELDS_SQL = r"""
record->>'user_id' AS user_id, record->>'platform' AS platform,
if(json_type(record, 'event_date') LIKE '%INT', TRY_CAST(record->>'event_date' AS BIGINT), NULL)
    AS event_date,
record->>'action' AS action, record->>'uri' AS uri, record->>'event_id' AS event_id,
if(json_type(record, 'file_index') LIKE '%INT', TRY_CAST(record->>'file_index' AS INT), NULL)
    AS file_index,
make_timestamp(epoch_us(TRY_CAST(
    regexp_extract(record->>'generation_time', '^[\d-]{10}T.*') AS TIMESTAMPTZ)))
    AS generation_time,
file_path AS source_filename"""


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived JSON Lines files into the raw table, 20 files per micro-batch."""
    return _load_raw_table(
        landing.stream_events(spark, _restore_archived_lines(spark, data_dir))
    )


RAW_EVENTS_SQL = rf"""
SELECT {RECORD_FIELDS_SQL}
FROM (SELECT file_path, if(json_valid(line_text), line_text, NULL) AS record
      FROM landing_lines WHERE regexp_matches(line_text, '[^\s\v]'))"""

LANDED_LAYERS_SQL = inputs.LAYERS_TEMPLATE.format(
    raw=RAW_EVENTS_SQL, clock=inputs.LOAD_CLOCK_SQL
)


def raw_events_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived multiline JSON files (one document each) into the raw table."""
    landing_dir = _restore_archived_documents(spark, data_dir)
    # Each document has only a few events, so micro-batches and tasks can process many files.
    events_df = landing.stream_events(
        spark, landing_dir, multiline=True, files_per_batch=10_000
    )
    return _load_raw_table(events_df.coalesce(get_shuffle_partitions(spark)))


RAW_EVENTS_MULTILINE_SQL = rf"""
WITH documents AS (
    SELECT file_path, split_part(body, chr(10), 1) AS first_line,
           CASE WHEN json_valid(body) THEN body WHEN json_valid(first_line) THEN first_line END
               AS document
    FROM landing_documents WHERE regexp_matches(body, '[^\s\v]'))
SELECT {RECORD_FIELDS_SQL}
FROM (SELECT file_path,
             unnest(if(json_type(document) = 'ARRAY', document->'$[*]', [document::JSON])) AS record
      FROM documents)"""


def rate_limited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files as a backlog and report which micro-batch loaded each file."""
    landing_dir = _restore_archived_lines(spark, data_dir, lines_per_piece=None)
    return load_backlog(
        inputs.scratch_warehouse(spark), landing.stream_events(spark, landing_dir)
    )


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered records into the bronze table."""
    warehouse = inputs.scratch_warehouse(spark)
    raw_stream = inputs.raw_stream(spark, data_dir)
    start_bronze(warehouse, raw_stream, inputs.LOAD_CLOCK).awaitTermination()
    return StreamTable(warehouse, BRONZE_EVENTS).read()


BRONZE_EVENTS_SQL = f"{LAYERS_SQL} SELECT * FROM bronze"


def daily_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the archived files and read its sessions as an unprivileged user."""
    settings = JobSettings(
        landing_path=_restore_archived_lines(spark, data_dir),
        namespace=inputs.scratch_namespace(),
        location=make_scratch_folder(spark),
        clock=inputs.LOAD_CLOCK,
    )
    job = DailyJob(spark, settings)
    job.run()
    return job.policies.read(USER_SESSIONS, Reader())


DAILY_JOB_END_TO_END_SQL = f"""{LANDED_LAYERS_SQL}
SELECT * REPLACE ('MASKED_' || sha256(user_id) AS user_id) FROM sessions"""


def append_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivered records under the main landing zone's next 100 batch numbers.

    Return per-batch statistics.
    """
    landing_dir = make_scratch_folder(spark)
    land_new_batches(
        inputs.raw(spark, data_dir), landing_dir, inputs.main_listing(spark, data_dir)
    )
    return batch_stats(landing.read_batches(spark, landing_dir))


APPEND_EVENT_BATCHES_SQL = f"""
SELECT batch_number, printf('events_batch_%04d.json', batch_number) AS batch_name,
       count(*) AS row_count, min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM (SELECT event_date,
             (coalesce(file_index, 0) % 100 + 100) % 100 + (
                 SELECT coalesce(max(number) + 1, 0) FROM ({BATCH_NUMBERS_SQL})
                 WHERE landing_root = '{inputs.MAIN_LANDING_ROOT}') AS batch_number
      FROM delivered_events)
GROUP BY batch_number"""


def json_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivered records under their original batch numbers and return batch statistics."""
    landing_dir = make_scratch_folder(spark)
    landing.write_batches(inputs.raw(spark, data_dir), landing_dir)
    return batch_stats(landing.read_batches(spark, landing_dir))


JSON_BATCH_SINK_SQL = """
SELECT file_index::BIGINT AS batch_number,
       'events_batch_' || coalesce(printf('%04d', file_index), 'null') || '.json' AS batch_name,
       count(*) AS row_count, min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM delivered_events GROUP BY file_index"""


def json_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from all archived JSON Lines files in a single micro-batch."""
    landing_dir = _restore_archived_lines(spark, data_dir)
    return _load_raw_table(
        landing.stream_events(spark, landing_dir, files_per_batch=None)
    )


JSON_STREAM_SCAN_SQL = RAW_EVENTS_SQL


def json_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the archived JSON documents without loading them into a table."""
    df = landing.read_events(
        spark, _restore_archived_documents(spark, data_dir), multiline=True
    )
    # Without coalescing, Spark would start a task for every 32 files, however small they are.
    return df.coalesce(get_shuffle_partitions(spark))


JSON_MULTILINE_SCAN_SQL = RAW_EVENTS_MULTILINE_SQL


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table from the delivered records, appending over several runs."""
    warehouse = inputs.scratch_warehouse(spark)
    for stream in replay(inputs.raw(spark, data_dir)):
        start_raw(warehouse, stream).awaitTermination()
    return StreamTable(warehouse, RAW_EVENTS).read()


STREAM_APPEND_SINK_SQL = DELIVERED_SQL


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze incrementally from a growing raw table, reading only new rows on each run."""
    warehouse = inputs.scratch_warehouse(spark)
    raw_table = StreamTable(warehouse, RAW_EVENTS)
    for stream in replay(inputs.raw(spark, data_dir), instalments=2):
        start_raw(warehouse, stream).awaitTermination()
        start_bronze(
            warehouse, raw_table.read_stream(), inputs.LOAD_CLOCK
        ).awaitTermination()
    return StreamTable(warehouse, BRONZE_EVENTS).read()


TABLE_STREAM_SCAN_SQL = BRONZE_EVENTS_SQL


def _restore_archived_lines(
    spark: SparkSession,
    data_dir: str,
    lines_per_piece: int | None = archive.LINES_PER_CHUNK,
) -> str:
    out_dir = make_scratch_folder(spark)
    archive.restore_lines(
        inputs.table(spark, data_dir, "landing_lines"), out_dir, lines_per_piece
    )
    return out_dir


def _restore_archived_documents(spark: SparkSession, data_dir: str) -> str:
    out_dir = make_scratch_folder(spark)
    archive.restore_documents(
        inputs.table(spark, data_dir, "landing_documents"), out_dir
    )
    return out_dir


def _load_raw_table(events_df: DataFrame) -> DataFrame:
    warehouse = inputs.scratch_warehouse(events_df.sparkSession)
    load_raw(warehouse, events_df)
    return StreamTable(warehouse, RAW_EVENTS).read()
