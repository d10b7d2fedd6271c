"""Data exposure and traffic reports computed with access policies applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from clickmill.operators.joins import null_safe_join
from clickmill.plans.dashboard import has_purchase
from clickmill.plans.gold import with_session_start
from clickmill.security.policies import (
    POLICY_BINDINGS,
    EVENT_MASKS,
    AccessPolicies,
    Reader,
)
from clickmill.sources.warehouse import TableSpec
from clickmill.tables import SESSION_KEY


def measure_exposure(policies: AccessPolicies, reader: Reader) -> DataFrame:
    """Count the rows and distinct sensitive values visible to `reader` in each secured table."""

    def measure_table(table: TableSpec) -> DataFrame:
        distinct_counts = {
            f"distinct_{name}s": (
                count_distinct(name) if name in table.columns else lit(None)
            )
            for name in EVENT_MASKS
        }
        return policies.read(table, reader).agg(
            lit(",".join(reader.groups)).alias("reader_group"),
            lit(table.name).alias("table_name"),
            F.count("*").alias("visible_rows"),
            *(
                count.cast("bigint").alias(name)
                for name, count in distinct_counts.items()
            ),
        )

    return reduce(
        DataFrame.unionByName,
        (measure_table(binding.table) for binding in POLICY_BINDINGS.values()),
    )


def host_traffic(masked_silver: DataFrame, masked_sessions: DataFrame) -> DataFrame:
    """Count events, users, sessions and purchasing sessions per host (masked URI).

    Both tables use the same user ID hash, so they can be joined without unmasking it.
    """
    session_host_counts = (
        with_session_start(masked_silver).groupBy(*SESSION_KEY, "uri").count()
    )
    purchasing_sessions = masked_sessions.filter(has_purchase()).select(
        *SESSION_KEY, "purchase_count"
    )
    return (
        null_safe_join(session_host_counts, purchasing_sessions, SESSION_KEY, "left")
        .groupBy(col("uri").alias("masked_uri"))
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
            F.count("*").alias("session_count"),
            F.count("purchase_count").alias("purchasing_sessions"),
        )
    )
