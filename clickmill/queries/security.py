"""Table and dashboard queries with each reader's access policies applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.clock import epoch_to_clamped_date
from clickmill.jobs import refresh
from clickmill.plans import dashboard, gold, requests
from clickmill.queries import dashboard as widgets
from clickmill.queries import inputs
from clickmill.queries.inputs import LAYERS_SQL, TODAY
from clickmill.security import directory, policies, reports
from clickmill.security.policies import AccessPolicies, Reader
from clickmill.session import stage
from clickmill.sources.warehouse import SnapshotTable, TableSpec
from clickmill.tables import DAILY_ACTIONS, SILVER_EVENTS, USER_SESSIONS

SENIOR_ANALYST = Reader((policies.PRIVILEGED_GROUP,), TODAY)
ORDINARY_READER = Reader(("users",), TODAY)

IS_RECENT_SQL = f"event_date >= DATE '{TODAY}' - 2"

MASKED_USER_SQL = "'MASKED_' || sha256(user_id)"

MASKED_URI_SQL = r"""
CASE WHEN NOT regexp_matches(uri, '[\s|"<>\\^`{}]|#.*#|%(.?$|.?[^[:xdigit:]])')
     THEN nullif(regexp_extract(uri,
         '^(?:[[:alpha:]][[:alnum:]+.-]*:)?//(?:[^/?#@]*@)?'
         || '([[:alnum:].-]+|\[[[:xdigit:]:]+\])(?::\d*)?(?:[/?#]|$)', 1), '') || '/***' END"""

# Must follow `WITH RECURSIVE`. Depth is capped at the group count, which no shortest path exceeds.
MEMBERSHIPS_SQL = """
paths AS (
    SELECT member_name AS reader_name, group_name, 1 AS depth
    FROM group_members WHERE member_kind = 'reader'
    UNION
    SELECT reader_name, m.group_name, depth + 1
    FROM paths JOIN group_members m ON m.member_kind = 'group' AND m.member_name = paths.group_name
    WHERE depth < (SELECT count(DISTINCT group_name) FROM group_members)),
readers AS (
    SELECT reader_name, bool_or(group_name = 'senior_analysts') AS privileged
    FROM paths GROUP BY ALL)"""


def secured_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver as an unprivileged reader, with user ID, event ID and URI masked."""
    return _read_unprivileged(SILVER_EVENTS, inputs.silver(spark, data_dir))


SECURED_SILVER_EVENTS_SQL = f"""{LAYERS_SQL}
SELECT * REPLACE ({MASKED_USER_SQL} AS user_id, 'REDACTED' AS event_id, {MASKED_URI_SQL} AS uri)
FROM silver"""


def secured_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sessions as an unprivileged reader, with user IDs deterministically pseudonymized."""
    return _read_unprivileged(USER_SESSIONS, inputs.sessions(spark, data_dir))


SECURED_USER_SESSIONS_SQL = f"""{LAYERS_SQL}
SELECT * REPLACE ({MASKED_USER_SQL} AS user_id) FROM sessions"""


def secured_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily rows visible to unprivileged readers: the last three days and future dates."""
    return _read_unprivileged(DAILY_ACTIONS, inputs.daily(spark, data_dir))


SECURED_DAILY_ACTIONS_SQL = f"{LAYERS_SQL} SELECT * FROM daily WHERE {IS_RECENT_SQL}"


def apply_access_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply policies to silver and both gold tables, and measure data exposure per reader type."""
    access_policies = _create_policies(spark)
    refresh.refresh_all(access_policies.warehouse, inputs.bronze(spark, data_dir))
    access_policies.apply()
    exposures = (
        reports.measure_exposure(access_policies, reader)
        for reader in (SENIOR_ANALYST, ORDINARY_READER)
    )
    return reduce(DataFrame.unionByName, exposures)


APPLY_ACCESS_POLICIES_SQL = f"""{LAYERS_SQL}
SELECT 'senior_analysts' AS reader_group, 'silver_events' AS table_name, count(*) AS visible_rows,
       count(DISTINCT user_id) AS distinct_user_ids, count(DISTINCT event_id) AS distinct_event_ids,
       count(DISTINCT uri) AS distinct_uris
FROM silver
UNION ALL
SELECT 'users', 'silver_events', count(*), count(DISTINCT user_id), least(count(*), 1),
       count(DISTINCT {MASKED_URI_SQL})
FROM silver
UNION ALL
SELECT unnest(['senior_analysts', 'users']), 'gold_user_sessions', count(*),
       count(DISTINCT user_id), NULL, NULL
FROM sessions
UNION ALL
SELECT 'senior_analysts', 'gold_daily_actions', count(*), NULL, NULL, NULL FROM daily
UNION ALL
SELECT 'users', 'gold_daily_actions', count(*), NULL, NULL, NULL FROM daily WHERE {IS_RECENT_SQL}"""


def sql_policy_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four policy UDFs on raw records for privileged and unprivileged readers."""
    access_policies = _create_policies(spark)
    access_policies.register_functions()

    def build_policy_exprs(reader: Reader, prefix: str, filter_alias: str) -> list[str]:
        mask_exprs = (
            f"{access_policies.mask_call(mask, column, reader)} AS {prefix}{column}"
            for column, mask in policies.EVENT_MASKS.items()
        )
        return [
            *mask_exprs,
            f"{access_policies.filter_call('day', reader)} AS {filter_alias}",
        ]

    records = inputs.raw(spark, data_dir).withColumn(
        "day", epoch_to_clamped_date("event_date")
    )
    return records.selectExpr(
        *build_policy_exprs(SENIOR_ANALYST, "", "privileged_visible"),
        *build_policy_exprs(ORDINARY_READER, "masked_", "visible"),
    )


SQL_POLICY_FUNCTIONS_SQL = f"""
SELECT user_id, event_id, uri, true AS privileged_visible, {MASKED_USER_SQL} AS masked_user_id,
       'REDACTED' AS masked_event_id, {MASKED_URI_SQL} AS masked_uri,
       coalesce(event_date >= epoch(DATE '{TODAY}' - 2), false) AS visible
FROM delivered_events"""


def masked_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and purchase metrics per host from the masked silver and session tables."""
    access_policies = _create_policies(spark)
    silver = refresh.refresh_silver(
        access_policies.warehouse, inputs.bronze(spark, data_dir)
    )
    refresh.refresh_sessions(access_policies.warehouse, silver)
    return reports.host_traffic(
        *_read_as_ordinary_reader(access_policies, SILVER_EVENTS, USER_SESSIONS)
    )


MASKED_HOST_TRAFFIC_SQL = f"""{LAYERS_SQL}
SELECT {MASKED_URI_SQL} AS masked_uri, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session) AS session_count,
       count(DISTINCT session) FILTER (bought) AS purchasing_sessions
FROM (SELECT *, (user_id, platform, session_start) AS session,
             bool_or(event_type = 'purchase') OVER (PARTITION BY session) AS bought
      FROM session_events)
GROUP BY ALL"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine dashboard queries on one snapshot of the tables as an unprivileged reader."""
    access_policies = _create_policies(spark)
    silver = stage(inputs.silver(spark, data_dir).select(*gold.SUMMARIZED_COLUMNS))
    refresh.refresh_gold(access_policies.warehouse, silver)
    return dashboard.all_widgets(
        *_read_as_ordinary_reader(access_policies, DAILY_ACTIONS, USER_SESSIONS)
    )


DASHBOARD_REFRESH_SQL = f"""
WITH visible AS ({SECURED_DAILY_ACTIONS_SQL})
SELECT 'daily_event_trend' AS widget, event_date, event_type AS category,
       event_count::DOUBLE AS measure
FROM visible
UNION ALL
SELECT 'action_share_breakdown', NULL, event_type, sum(action_share_pct) FROM visible GROUP BY ALL
UNION ALL
SELECT 'total_daily_events', event_date, NULL, sum(total_daily_events) FROM visible GROUP BY ALL
UNION ALL
SELECT 'unique_users_over_time', event_date, NULL, sum(unique_users) FROM visible GROUP BY ALL
UNION ALL
SELECT 'date_facet', event_date, NULL, count(*) FROM visible GROUP BY ALL
UNION ALL
SELECT 'purchase_rate', NULL, NULL, purchase_rate FROM ({widgets.PURCHASE_RATE_SQL})
UNION ALL
SELECT 'avg_purchases_per_purchasing_session', NULL, NULL, avg_purchases
FROM ({widgets.AVG_PURCHASES_PER_PURCHASING_SESSION_SQL})
UNION ALL
SELECT unnest(['purchase_rate_by_platform', 'platform_facet']), NULL, platform,
       unnest([purchase_rate, session_count])
FROM ({widgets.PURCHASE_RATE_BY_PLATFORM_SQL})"""


def nested_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reader's direct and inherited groups to show who bypasses the policies."""
    return directory.reader_groups(inputs.table(spark, data_dir, "group_members"))


NESTED_GROUP_MEMBERSHIP_SQL = f"""
WITH RECURSIVE {MEMBERSHIPS_SQL}
SELECT reader_name, group_name, min(depth) AS depth,
       group_name = 'senior_analysts' AS grants_privilege
FROM paths GROUP BY ALL"""


def privileged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's privilege flag and a summary of the daily rows visible to them."""
    daily = inputs.daily(spark, data_dir)
    return requests.daily_rows_per_reader(daily, _privileges(spark, data_dir), TODAY)


PRIVILEGED_READ_SQL = f"""{LAYERS_SQL}, {MEMBERSHIPS_SQL}
SELECT reader_name, privileged, count(event_date) AS visible_rows,
       coalesce(sum(event_count), 0)::BIGINT AS visible_events,
       min(event_date) AS first_visible_date
FROM readers LEFT JOIN daily ON privileged OR {IS_RECENT_SQL}
GROUP BY ALL"""


def daily_page_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page metrics per request, using the reader's row filter and selected date."""
    page_requests = inputs.table(spark, data_dir, "dashboard_requests")
    daily = inputs.daily(spark, data_dir)
    return requests.daily_page_metrics(
        page_requests, daily, _privileges(spark, data_dir)
    )


DAILY_PAGE_PER_REQUEST_SQL = f"""{LAYERS_SQL}, {MEMBERSHIPS_SQL}
SELECT request_id, privileged IS TRUE AS privileged, count(DISTINCT event_date) AS day_count,
       sum(event_count)::BIGINT AS sum_event_count,
       sum(total_daily_events)::BIGINT AS sum_total_daily_events,
       sum(unique_users)::BIGINT AS sum_unique_users,
       sum(action_share_pct)::DECIMAL(15, 2) AS sum_action_share_pct
FROM dashboard_requests
LEFT JOIN readers USING (reader_name)
LEFT JOIN daily ON (privileged OR event_date >= make_timestamp(epoch_us(requested_at))::DATE - 2)
               AND (selected_date IS NULL OR selected_date = event_date)
GROUP BY ALL"""


def _create_policies(spark: SparkSession) -> AccessPolicies:
    return AccessPolicies(inputs.scratch_warehouse(spark), inputs.scratch_namespace())


def _read_as_ordinary_reader(
    access_policies: AccessPolicies, *tables: TableSpec
) -> list[DataFrame]:
    access_policies.apply(*tables)
    return [access_policies.read(table, ORDINARY_READER) for table in tables]


def _read_unprivileged(table: TableSpec, df: DataFrame) -> DataFrame:
    access_policies = _create_policies(df.sparkSession)
    SnapshotTable(access_policies.warehouse, table).replace(df)
    return _read_as_ordinary_reader(access_policies, table)[0]


def _privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.reader_privileges(inputs.table(spark, data_dir, "group_members"))
