"""Publish data quality metrics and silver's change feed for each run of the daily job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, explode, lit

from clickmill.functions.clock import timestamp_literal
from clickmill.jobs.refresh import SILVER_CHANGES
from clickmill.jobs.silver_log import SilverLog
from clickmill.operators.changes import as_inserts
from clickmill.operators.expectations import Rule, count_rule_results
from clickmill.plans.layers import SILVER_RULES
from clickmill.sources.deliveries import DeliveryTable
from clickmill.sources.warehouse import TableSpec, Warehouse
from clickmill.streaming.ingest import BRONZE_RULE_COUNTS

RULE_LOG = TableSpec(
    name="rule_log",
    columns={
        "run_no": "int",
        "run_at": "timestamp",
        "layer": "string",
        "rule_name": "string",
        "passed_rows": "bigint",
        "failed_rows": "bigint",
        "passed_total": "bigint",
        "failed_total": "bigint",
    },
    comment="The rows that passed and failed each quality rule, in each run and in all so far",
    quality="silver",
    key=("run_no", "rule_name"),
)


class RuleLog(DeliveryTable):
    """Rule counts with one delivery per run, covering the bronze deliveries since the previous run.

    Rows loaded by a failed run are therefore counted by the next one, and none are counted twice.
    """

    bookkeeping_columns = {"bronze_through": "bigint"}

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, RULE_LOG)

    def bronze_through(self, run_number: int) -> int:
        """Return the last bronze delivery ID covered by a run, or -1 if none existed yet."""
        return (
            self.read_delivery(run_number).first().bronze_through if run_number else -1
        )

    def add_run(
        self,
        bronze_rules: Sequence[Rule],
        deduplicated: DataFrame,
        run_at: datetime | None,
    ) -> None:
        """Log rule counts for new raw rows and for `deduplicated` rows with a new `delivery_id`."""
        previous_run = self.last_delivery() or 0
        last_counted_id = self.bronze_through(previous_run)
        counts_table = DeliveryTable(self.warehouse, BRONZE_RULE_COUNTS)
        latest_id = counts_table.last_delivery()

        rule_names = explode(lit([rule.name for rule in bronze_rules])).alias(
            "rule_name"
        )
        bronze_counts = _union_all(
            self.warehouse.spark.range(1).select(rule_names),
            counts_table.history(last_counted_id),
        )
        silver_counts = count_rule_results(
            deduplicated.filter(f"delivery_id > {last_counted_id}"), SILVER_RULES
        )
        previous_totals = self.history(after=previous_run - 1).drop(
            "passed_rows", "failed_rows"
        )
        all_counts = _union_all(
            bronze_counts.withColumn("layer", lit("bronze")),
            silver_counts.withColumn("layer", lit("silver")),
            previous_totals,
        )
        passed = F.sum("passed_rows")
        failed = F.sum("failed_rows")
        run_metrics = (
            all_counts.fillna(0)
            .groupBy("layer", "rule_name")
            .agg(
                passed.alias("passed_rows"),
                failed.alias("failed_rows"),
                (F.sum("passed_total") + passed).alias("passed_total"),
                (F.sum("failed_total") + failed).alias("failed_total"),
                lit(previous_run + 1).alias("run_no"),
                (timestamp_literal(run_at) if run_at else current_timestamp()).alias(
                    "run_at"
                ),
                lit(last_counted_id if latest_id is None else latest_id).alias(
                    "bronze_through"
                ),
            )
        )
        self.append(run_metrics, previous_run + 1)


def publish_merged_changes(warehouse: Warehouse) -> None:
    """Publish the rows that each logged run merged into silver, under its run number.

    Merges are insert-only. The first run also publishes the job's initial rows.
    """
    log = RuleLog(warehouse)
    silver = SilverLog(warehouse)
    feed = DeliveryTable(warehouse, SILVER_CHANGES)
    for run_number in range(
        (feed.last_delivery() or 0) + 1, (log.last_delivery() or 0) + 1
    ):
        last_published_id = (
            log.bronze_through(run_number - 1) if run_number > 1 else None
        )
        merged = silver.history(after=last_published_id).filter(silver.visible_if)
        feed.append(
            as_inserts(
                merged.filter(f"delivery_id <= {log.bronze_through(run_number)}")
            ),
            run_number,
        )


def receive_changes(warehouse: Warehouse, consumer: str) -> DeliveryTable:
    """Copy unconsumed changes into the consumer's own table, named `consumer`.

    Each row keeps its original delivery ID in `published_as`. The consumer's offset is its table's
    last delivery ID, so the rows and the offset are committed together.
    """
    columns = {"published_as": "bigint", **SILVER_CHANGES.columns}
    consumer_table = DeliveryTable(
        warehouse, replace(SILVER_CHANGES, name=consumer, columns=columns)
    )
    feed = DeliveryTable(warehouse, SILVER_CHANGES)
    if (latest_id := feed.last_delivery()) is not None:
        pending = feed.history(after=consumer_table.last_delivery()).filter(
            f"delivery_id <= {latest_id}"
        )
        consumer_table.append(
            pending.withColumnRenamed("delivery_id", "published_as"), latest_id
        )
    return consumer_table


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
