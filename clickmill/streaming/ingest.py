"""Ingest landing files into raw, and raw into bronze, with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.operators.expectations import Rule, count_rule_results
from clickmill.plans.layers import BRONZE_RULES, to_bronze
from clickmill.session import LISTING_SETTING, run_concurrently, with_defaults
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.sources.warehouse import StreamTable, TableSpec, Warehouse
from clickmill.streaming.micro_batches import for_each_micro_batch
from clickmill.tables import BRONZE_EVENTS, RAW_EVENTS

BRONZE_RULE_COUNTS = TableSpec(
    name="bronze_rule_counts",
    columns={"rule_name": "string", "passed_rows": "bigint", "failed_rows": "bigint"},
    comment="How the raw rows of each bronze delivery fared under each bronze rule",
    quality="bronze",
)

RULE_METRICS = TableSpec(
    name="bronze_rule_metrics",
    columns={
        "file_index": "int",
        "rule_name": "string",
        "passed_rows": "bigint",
        "failed_rows": "bigint",
        "failure_rate": "double",
    },
    comment="How the rows of each landed batch fared under each bronze rule",
    quality="bronze",
    key=("file_index", "rule_name"),
)


def start_raw(warehouse: Warehouse, landing_df: DataFrame) -> StreamingQuery:
    """Start appending unprocessed files from `landing.stream_events` to the raw table."""
    return StreamTable(warehouse, RAW_EVENTS).append(landing_df)


def load_raw(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Run `start_raw` and block until all available files are loaded."""
    with _small_file_settings(landing_df.sparkSession):
        start_raw(warehouse, landing_df).awaitTermination()


def start_bronze(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime | None = None,
    rules: Sequence[Rule] = BRONZE_RULES,
) -> StreamingQuery:
    """Start appending the valid rows of a raw stream to the bronze table."""
    return StreamTable(warehouse, BRONZE_EVENTS).append(to_bronze(raw, clock, rules))


def deliver_bronze(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime | None = None,
    rules: Sequence[Rule] = BRONZE_RULES,
) -> None:
    """Write each micro-batch of a raw stream as a bronze delivery, along with its rule counts.

    Unlike the table written by `start_bronze`, this one can be compacted while consumers read it
    incrementally. Use only one of the two per warehouse.
    """
    bronze_table = DeliveryTable(warehouse, BRONZE_EVENTS)
    counts_table = DeliveryTable(warehouse, BRONZE_RULE_COUNTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: bronze_table.append(to_bronze(batch_df, clock, rules), batch_id),
            lambda: counts_table.append(count_rule_results(batch_df, rules), batch_id),
        )

    for_each_micro_batch(warehouse, BRONZE_EVENTS.name, raw, write_batch)


def load_backlog(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Load landing files into a raw table partitioned by micro-batch.

    Returns each loaded file with its `row_count` and `micro_batch` ID, showing how the backlog
    was processed. This is an alternative to `start_raw`; do not use both.
    """
    table = DeliveryTable(warehouse, RAW_EVENTS)
    with table.appending() as append:
        for_each_micro_batch(warehouse, "backlog", landing_df, append)
    counts = table.history().groupBy("source_filename", "delivery_id").count()
    return counts.selectExpr(
        "source_filename", "count AS row_count", "delivery_id AS micro_batch"
    )


def monitor_rules(
    warehouse: Warehouse, raw: DataFrame, rules: Sequence[Rule] = BRONZE_RULES
) -> None:
    """Upsert running pass and fail counts per landing batch and rule on each micro-batch."""
    table = UpsertTable(warehouse, RULE_METRICS)
    passed = F.sum("passed_rows")
    failed = F.sum("failed_rows")

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_rule_results(
            batch_df, rules, by=["file_index"]
        ).withColumn("is_new", lit(True))
        totals = (
            batch_counts.unionByName(table.read(batch_id - 1), allowMissingColumns=True)
            .groupBy(*RULE_METRICS.key)
            .agg(
                passed.alias("passed_rows"),
                failed.alias("failed_rows"),
                (failed / (passed + failed)).alias("failure_rate"),
                bool_or("is_new").alias("has_grown"),
            )
        )
        table.upsert(totals.filter("has_grown"), batch_id)

    for_each_micro_batch(warehouse, RULE_METRICS.name, raw, upsert_metrics)


def _small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit listing parallelism: by default each micro-batch is relisted with one task per file."""
    return with_defaults(
        spark, {LISTING_SETTING: 2 * spark.sparkContext.defaultParallelism}
    )
