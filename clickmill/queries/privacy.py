"""Process user data erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.daily import DailyJob, JobSettings
from clickmill.jobs.erasure import (
    compute_erasure_stats,
    erasure_report,
    migrate_without_users,
)
from clickmill.queries import inputs
from clickmill.queries.inputs import (
    DELIVERED_SQL,
    LAYERS_SQL,
    LAYERS_TEMPLATE,
    LOAD_CLOCK_SQL,
)
from clickmill.session import make_scratch_folder, get_shared_folder, stage
from clickmill.sources.files import temporary_folder


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users who requested erasure from all five tables and report before/after counts.

    The full tables are first written to a temporary directory unique to this run. That directory
    and all original files are deleted before the rewritten tables are read to verify the erasure.
    """
    requests_df = inputs.table(spark, data_dir, "erasure_requests")
    with temporary_folder(spark, get_shared_folder(spark)) as original_dir:
        settings = JobSettings(
            make_scratch_folder(spark), inputs.scratch_namespace(), original_dir
        )
        job = DailyJob(spark, settings)
        job.start_from(inputs.raw(spark, data_dir), inputs.bronze(spark, data_dir))
        before_df = stage(compute_erasure_stats(job.tables(), requests_df))
        migrated_job = migrate_without_users(
            job, requests_df, make_scratch_folder(spark)
        )
    return erasure_report(
        before_df, compute_erasure_stats(migrated_job.tables(), requests_df)
    )


IS_REQUESTED_SQL = "coalesce(user_id IN (SELECT user_id FROM erasure_requests), false)"

REMAINING_LAYERS_SQL = LAYERS_TEMPLATE.format(
    raw=f"FROM ({DELIVERED_SQL}) WHERE NOT {IS_REQUESTED_SQL}", clock=LOAD_CLOCK_SQL
)

USER_CENSUS_TEMPLATE = f"""
SELECT '{{name}}' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS users,
       coalesce(sum({{events}}), 0) AS events, count(*) FILTER (is_requested) AS requested_rows,
       count(DISTINCT user_id) FILTER (is_requested) AS requested_users
FROM (SELECT *, {IS_REQUESTED_SQL} AS is_requested FROM {{layer}})"""

CENSUS_SQL = f"""
{USER_CENSUS_TEMPLATE.format(name="raw_events", layer="raw", events=1)} UNION ALL
{USER_CENSUS_TEMPLATE.format(name="bronze_events", layer="bronze", events=1)} UNION ALL
{USER_CENSUS_TEMPLATE.format(name="silver_events", layer="silver", events=1)} UNION ALL
{USER_CENSUS_TEMPLATE.format(name="gold_user_sessions", layer="sessions", events="event_count")}
UNION ALL
SELECT 'gold_daily_actions', count(*), coalesce(sum(unique_users), 0),
       coalesce(sum(event_count), 0), NULL, NULL
FROM daily"""

ERASE_USERS_SQL = f"""
SELECT table_name, old.row_count AS rows_before, new.row_count AS rows_after,
       old.requested_users AS users_erased, new.requested_rows AS rows_left,
       new.users::BIGINT AS users_after, new.events::BIGINT AS events_after
FROM ({LAYERS_SQL} {CENSUS_SQL}) old
JOIN ({REMAINING_LAYERS_SQL} {CENSUS_SQL}) new USING (table_name)"""
