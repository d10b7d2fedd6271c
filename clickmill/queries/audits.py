"""Data quality audits for dropped, duplicate, late and missing records from landing to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.quarantine import quarantine_rows
from clickmill.jobs.refresh import refresh_all
from clickmill.plans import audits, landing_audits, monitoring
from clickmill.plans.layers import TimeRange
from clickmill.queries import inputs
from clickmill.queries.inputs import BATCH_NUMBERS_SQL, DELIVERED_SQL, LAYERS_SQL
from clickmill.sources.warehouse import SnapshotTable
from clickmill.tables import BRONZE_EVENTS

# 2024-01-01 (inclusive) to 2024-04-01 (exclusive), in epoch seconds.
FIRST_QUARTER = TimeRange(1_704_067_200, 1_711_929_600)

ACTIONS_SQL = "('click', 'pageview', 'scroll', 'add_to_cart', 'purchase', 'search')"


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each of the six data quality rules."""
    return audits.expectation_metrics(
        inputs.raw(spark, data_dir), inputs.bronze(spark, data_dir)
    )


EXPECTATION_METRICS_SQL = f"""{LAYERS_SQL}
SELECT layer, rule_name, passed_rows, checked_rows - passed_rows AS failed_rows
FROM (SELECT 'bronze' AS layer, count(*) AS checked_rows,
             unnest(['user_id_not_null', 'action_not_null', 'event_date_exists']) AS rule_name,
             unnest([count(user_id), count(action), count(event_date)]) AS passed_rows
      FROM raw
      UNION ALL
      SELECT 'silver', count(*), unnest(['valid_action', 'event_id_not_null', 'uri_not_null']),
             unnest([count(*) FILTER (event_type IN {ACTIONS_SQL}), count(event_id), count(uri)])
      FROM first_copies)"""


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail data quality checks, along with their failed rules."""
    return quarantine_rows(inputs.scratch_warehouse(spark), inputs.raw(spark, data_dir))


QUARANTINE_REJECTED_EVENTS_SQL = f"""
SELECT * EXCLUDE (early, late), if(early <> '', 'bronze', 'silver') AS layer,
       if(early <> '', early, late) AS failed_rules
FROM (SELECT *,
             concat_ws(',', if(user_id IS NULL, 'user_id_not_null', NULL),
                       if(action IS NULL, 'action_not_null', NULL),
                       if(event_date IS NULL, 'event_date_exists', NULL)) AS early,
             concat_ws(',', if(action IN {ACTIONS_SQL}, NULL, 'valid_action'),
                       if(event_id IS NULL, 'event_id_not_null', NULL),
                       if(uri IS NULL, 'uri_not_null', NULL)) AS late
      FROM ({DELIVERED_SQL}))
WHERE early <> '' OR late <> ''"""


def epoch_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records timestamped outside the quarter due to clock errors or millisecond epochs."""
    return audits.find_invalid_timestamps(inputs.raw(spark, data_dir), FIRST_QUARTER)


EPOCH_RANGE_CHECK_SQL = """
SELECT event_id, user_id, event_date, source_filename,
       CASE WHEN event_date < 1704067200 THEN 'too_early'
            WHEN event_date BETWEEN 1704067200000 AND 1711929599999 THEN 'milliseconds'
            ELSE 'too_late' END AS reason
FROM delivered_events WHERE event_date < 1704067200 OR event_date >= 1711929600"""


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from each source file that reached bronze and silver."""
    layer_loaders = (inputs.raw, inputs.bronze, inputs.silver)
    return audits.file_lineage(
        *(load_layer(spark, data_dir) for load_layer in layer_loaders)
    )


SOURCE_FILE_LINEAGE_SQL = f"""{LAYERS_SQL}
SELECT source_filename, raw_rows, coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(silver_rows, 0) AS silver_rows, first_event, last_event
FROM (SELECT source_filename, count(*) AS raw_rows FROM raw GROUP BY ALL)
LEFT JOIN (SELECT source_filename, count(*) AS bronze_rows, min(event_timestamp) AS first_event,
                  max(event_timestamp) AS last_event
           FROM bronze GROUP BY ALL) USING (source_filename)
LEFT JOIN (SELECT source_filename, count(*) AS silver_rows FROM silver GROUP BY ALL)
USING (source_filename)"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and both gold tables, then reconcile daily counts against bronze."""
    warehouse = inputs.scratch_warehouse(spark)
    bronze_df = SnapshotTable(warehouse, BRONZE_EVENTS).replace(
        inputs.bronze(spark, data_dir)
    )
    return audits.reconcile_layers(bronze_df, *refresh_all(warehouse, bronze_df))


LAYER_RECONCILIATION_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(*) AS bronze_rows, count(*) - count(DISTINCT row_hash) AS duplicate_rows,
       count(DISTINCT row_hash) FILTER (NOT kept) AS rejected_rows,
       count(DISTINCT row_hash) FILTER (kept) AS silver_rows,
       silver_rows AS session_events, silver_rows AS daily_events, true AS balanced
FROM (SELECT *, row_hash IN (SELECT row_hash FROM silver) AS kept FROM copies)
GROUP BY event_date"""


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once and flag conflicting platform values."""
    return audits.duplicate_deliveries(inputs.bronze(spark, data_dir))


DUPLICATE_DELIVERY_AUDIT_SQL = f"""{LAYERS_SQL}
SELECT row_hash, count(*) AS copies, count(DISTINCT source_filename) AS file_count,
       count(DISTINCT [platform]) AS platform_count, platform_count > 1 AS platform_conflict,
       min(generation_time) AS first_delivered, max(generation_time) AS last_delivered
FROM copies GROUP BY row_hash HAVING count(*) > 1"""


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that appear more than once after deduplication."""
    return audits.reused_event_ids(inputs.bronze(spark, data_dir))


REUSED_EVENT_IDS_SQL = f"""{LAYERS_SQL}
SELECT event_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT event_timestamp) AS time_count, count(DISTINCT event_type) AS action_count,
       count(DISTINCT uri) AS uri_count, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event
FROM silver GROUP BY event_id HAVING count(*) > 1"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per delivery date and how many earlier gold dates need recomputing."""
    return audits.arrival_lateness(inputs.bronze(spark, data_dir))


ARRIVAL_LATENESS_SQL = f"""{LAYERS_SQL}
SELECT delivery_date, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 1800) AS late_rows,
       count(DISTINCT event_day) FILTER (event_day < delivery_date) AS earlier_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM (SELECT generation_time::DATE AS delivery_date, event_timestamp::DATE AS event_day,
             floor(epoch(generation_time))::BIGINT - event_date AS delay
      FROM bronze WHERE generation_time IS NOT NULL)
GROUP BY delivery_date"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour of the quarter with its baseline traffic and flag drops and surges."""
    return monitoring.hourly_volume(inputs.silver(spark, data_dir), FIRST_QUARTER)


HOURLY_VOLUME_ANOMALIES_SQL = f"""{LAYERS_SQL},
hours AS MATERIALIZED (
    SELECT hour_start, count(user_id) AS event_count, count(DISTINCT user_id) AS unique_users
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) grid(hour_start)
    LEFT JOIN silver ON date_trunc('hour', event_timestamp) = hour_start GROUP BY ALL)
SELECT *, 2 * (sqrt(unique_users) - sqrt(usual_users)) AS deviations,
       CASE WHEN deviations >= 3.5 AND unique_users >= 1.5 * usual_users THEN 'surge'
            WHEN deviations <= -3.5 AND 1.5 * unique_users <= usual_users THEN 'drop'
            ELSE 'normal' END AS verdict
FROM (SELECT own.*, median(other.unique_users) AS usual_users
      FROM hours own JOIN hours other
        ON abs(date_diff('hour', own.hour_start, other.hour_start)) IN (168, 336, 504, 672)
      GROUP BY ALL)"""


def rejected_action_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the action values rejected by silver, each with its likely valid spelling."""
    return monitoring.rejected_actions(inputs.raw(spark, data_dir))


REJECTED_ACTION_SPELLINGS_SQL = rf"""
SELECT action, count(*) AS row_count, count(DISTINCT source_filename) AS file_count,
       min(generation_time) AS first_delivered, max(generation_time) AS last_delivered,
       (SELECT first(valid ORDER BY errors, valid)
        FROM (SELECT valid, levenshtein(
                  regexp_replace(lower(trim(action, ' ')), '[^ -~]', '?', 'g'), valid) AS errors
              FROM unnest([{ACTIONS_SQL[1:-1]}]) actions(valid))
        WHERE errors <= 2) AS likely_action
FROM ({DELIVERED_SQL}) WHERE action NOT IN {ACTIONS_SQL} GROUP BY action"""


def landing_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown fields, type mismatches and malformed lines the fixed schema silently loses."""
    return landing_audits.schema_audit(inputs.table(spark, data_dir, "landing_lines"))


LANDING_SCHEMA_AUDIT_SQL = r"""
WITH lines AS (
    SELECT file_path,
           if(json_valid(line_text) AND regexp_matches(line_text, '^\s*\{'), line_text, NULL)
               AS record
    FROM landing_lines WHERE regexp_matches(line_text, '\S')),
fields AS (
    SELECT file_path, key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
                WHEN type = 'DOUBLE' THEN 'float' ELSE lower(type) END AS json_type,
           CASE WHEN key IN ('event_date', 'file_index') THEN 'integer'
                WHEN key IN ('user_id', 'platform', 'action', 'uri', 'event_id', 'generation_time')
                THEN 'string' END AS declared
    FROM lines, json_each(record)
    UNION ALL
    SELECT file_path, NULL, 'invalid', NULL FROM lines WHERE record IS NULL)
SELECT field_name, json_type,
       CASE WHEN field_name IS NULL THEN 'broken_line' WHEN declared IS NULL THEN 'unknown_field'
            WHEN json_type IN (declared, 'null') THEN 'ok' ELSE 'wrong_type' END AS verdict,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count
FROM fields GROUP BY ALL"""


def next_batch_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next free batch number of each landing root."""
    return landing_audits.next_batch_numbers(
        inputs.table(spark, data_dir, "landing_entries")
    )


NEXT_BATCH_INDEX_SQL = f"""
SELECT landing_root, count(number) AS numbered_entries, count(*) - count(number) AS skipped_entries,
       coalesce(max(number), -1) + 1 AS next_index
FROM ({BATCH_NUMBERS_SQL}) GROUP BY landing_root"""


def landing_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the batch number sequence of each landing root."""
    return landing_audits.batch_gaps(inputs.table(spark, data_dir, "landing_entries"))


LANDING_BATCH_GAPS_SQL = f"""
SELECT landing_root, number + 1 AS gap_start,
       lead(number) OVER (PARTITION BY landing_root ORDER BY number) - 1 AS gap_end,
       gap_end - number AS missing_batches
FROM ({BATCH_NUMBERS_SQL}) WHERE number IS NOT NULL QUALIFY missing_batches > 0"""


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch in the main landing zone is loaded, pending or deleted."""
    return landing_audits.backlog(
        inputs.main_listing(spark, data_dir), inputs.raw(spark, data_dir)
    )


LANDING_BACKLOG_SQL = rf"""
SELECT batch_folder,
       CASE WHEN count(entry_name) = 0 THEN 'gone' WHEN count(source_filename) = 0 THEN 'waiting'
            ELSE 'loaded' END AS status,
       count(source_filename) AS raw_rows, count(DISTINCT source_filename) AS file_count,
       make_timestamp(epoch_us(max(modified_at))) AS modified_at
FROM (SELECT entry_path AS batch_folder, * FROM landing_entries
      WHERE landing_root = '{inputs.MAIN_LANDING_ROOT}'
        AND regexp_full_match(entry_name, 'events_batch_\d+\.json/'))
FULL JOIN (SELECT regexp_extract(source_filename, '(?s)^.*/') AS batch_folder, source_filename
           FROM delivered_events) USING (batch_folder)
GROUP BY batch_folder"""
