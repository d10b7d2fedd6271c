"""Daily pipeline from landing JSON files to secured gold tables, in one Spark application."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.jobs.incremental import update_daily_actions, update_sessions
from clickmill.jobs.refresh import (
    publish_silver_changes,
    refresh_all,
    refresh_gold,
    refresh_silver,
)
from clickmill.jobs.run_log import RuleLog, publish_merged_changes
from clickmill.jobs.silver_log import Delivery, SilverLog
from clickmill.plans.layers import (
    BRONZE_RULES,
    TimeRange,
    as_events,
    deduplicate,
    get_rejected_events,
)
from clickmill.security.policies import AccessPolicies
from clickmill.session import run_concurrently
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.sources.exclusions import ExclusionList
from clickmill.sources.landing import FILES_PER_MICRO_BATCH, stream_events
from clickmill.sources.warehouse import (
    TARGET_FILE_BYTES,
    SnapshotTable,
    StreamTable,
    Warehouse,
)
from clickmill.streaming.ingest import deliver_bronze, start_raw
from clickmill.tables import (
    BRONZE_EVENTS,
    DAILY_ACTIONS,
    RAW_EVENTS,
    SILVER_EVENTS,
    USER_SESSIONS,
)

# Delivery ID for the rows that seed a job. The job's own micro-batch IDs start at 0.
CARRYOVER_DELIVERY_ID = -1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Storage locations and processing options for the daily job.

    Attributes:
        landing_path: The directory that receives the JSON batches.
        namespace: The catalog namespace of the tables.
        location: The directory on shared storage for tables and streaming checkpoints.
        function_namespace: The namespace of the policy functions. Defaults to `namespace`.
        multiline: Read each file as one JSON document instead of JSON Lines.
        files_per_batch: The maximum number of files per micro-batch; 0 for no limit.
        bytes_per_batch: The maximum bytes of raw data per bronze and silver batch, which limits
            the work lost on failure. Defaults to one full-sized file per shuffle partition.
        clock: The load timestamp to record. Defaults to the current time.
        allowed_times: If set, bronze also drops events with timestamps outside this range.
        incremental: Merge only new bronze rows into silver and gold. The results match a full
            rebuild, provided that the load timestamp increases between runs.
        publish_changes: Also write each run's silver changes to a change feed.
        file_bytes: If set, each run ends by compacting bronze, silver and gold to this file size.
        partition_by: Partition columns for rebuilt tables, keyed by table name. Partitioning silver
            by `event_date` speeds up reads of short date ranges but adds a shuffle to each rebuild.
    """

    landing_path: str
    namespace: str
    location: str
    function_namespace: str | None = None
    multiline: bool = False
    files_per_batch: int = FILES_PER_MICRO_BATCH
    bytes_per_batch: int | None = None
    clock: datetime | None = None
    allowed_times: TimeRange | None = None
    incremental: bool = False
    publish_changes: bool = False
    file_bytes: int | None = None
    partition_by: Mapping[str, Sequence[str]] | None = None

    def __post_init__(self) -> None:
        if self.incremental and self.partition_by:
            raise ValueError("Incremental tables are partitioned by delivery")

    @classmethod
    def from_file(cls, path: str) -> JobSettings:
        """Load an environment's settings from a TOML file whose keys match the attribute names."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if "allowed_times" in config:
            config["allowed_times"] = TimeRange(**config["allowed_times"])
        return cls(**config)


class DailyJob:
    """The daily pipeline's stages. A failed stage stops the later ones; all are safe to rerun."""

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        self.settings = settings
        self.warehouse = Warehouse(
            spark, settings.namespace, settings.location, settings.partition_by
        )
        self.policies = AccessPolicies(self.warehouse, settings.function_namespace)
        time_range = settings.allowed_times
        self.bronze_rules = (
            (*BRONZE_RULES, time_range.rule) if time_range else BRONZE_RULES
        )
        self.raw = StreamTable(self.warehouse, RAW_EVENTS)
        self.bronze = DeliveryTable(self.warehouse, BRONZE_EVENTS)
        if settings.incremental:
            self.silver = SilverLog(self.warehouse)
            gold_table_cls = UpsertTable
        else:
            self.silver = SnapshotTable(self.warehouse, SILVER_EVENTS)
            gold_table_cls = SnapshotTable
        self.sessions = gold_table_cls(self.warehouse, USER_SESSIONS)
        self.daily = gold_table_cls(self.warehouse, DAILY_ACTIONS)
        self.rule_log = RuleLog(self.warehouse)
        self.erased_users = ExclusionList(
            spark, f"{self.warehouse.root}/erased_users", "user_id"
        )

    @property
    def carried_files(self) -> ExclusionList:
        """Files ingested before migration to this location. A full refresh resets the list."""
        path = f"{self.warehouse.location}/carried_files"
        return ExclusionList(self.warehouse.spark, path, "source_filename")

    def run(self, full_refresh: bool = False) -> None:
        """Ingest new files, refresh silver and gold, and apply the access policies.

        A `full_refresh` first resets all tables, logs and checkpoints, then reloads the current
        landing zone. This drops rows from deleted files, and later runs resume from the new state.
        """
        if full_refresh:
            self.warehouse.start_afresh(RAW_EVENTS)
        self.ingest()
        self.refresh()
        if self.settings.file_bytes:
            self.compact(self.settings.file_bytes)
        self.secure()

    def start_from(self, raw: DataFrame, bronze: DataFrame) -> None:
        """Seed a new location with existing raw and bronze rows, and build silver and gold."""
        self.bronze.append(bronze, CARRYOVER_DELIVERY_ID)
        if self.settings.incremental:
            self._merge(CARRYOVER_DELIVERY_ID)
        else:
            refresh_all(self.warehouse, self.bronze.read())
        self.raw.seed(raw)

    def ingest(self) -> None:
        """Load unprocessed landing files into raw, then load the new rows into bronze."""
        log.info("Loading new files from %s", self.settings.landing_path)
        start_raw(self.warehouse, self.landed_files()).awaitTermination()
        self.load_bronze()

    def load_bronze(self) -> None:
        """Load unprocessed raw rows into bronze."""
        raw_stream = self.raw.read_stream(self.settings.bytes_per_batch)
        deliver_bronze(
            self.warehouse, raw_stream, self.settings.clock, self.bronze_rules
        )

    def refresh(self) -> None:
        """Refresh silver and gold from bronze, and log data quality results for new rows."""
        log.info("Refreshing silver and gold in %s", self.warehouse.namespace)
        if self.settings.incremental:
            self._merge_new_deliveries()
            self._log_run(self.silver.history())
        else:
            silver = refresh_silver(self.warehouse, self.bronze.read())
            run_concurrently(
                self.warehouse.spark,
                lambda: refresh_gold(self.warehouse, silver),
                lambda: self._log_run(self._first_copies(silver)),
            )
        if self.settings.publish_changes and self.settings.incremental:
            publish_merged_changes(self.warehouse)
        elif self.settings.publish_changes:
            publish_silver_changes(self.warehouse)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the delivery tables. Rebuilt tables do not accumulate files across runs."""
        log.info("Compacting to files of %d bytes", file_bytes)
        for table in (self.bronze, self.silver, self.sessions, self.daily):
            if isinstance(table, DeliveryTable):
                table.fold(file_bytes)

    def secure(self) -> None:
        """Register any tables missing from this session's catalog, then apply access policies."""
        log.info("Applying access policies")
        for table in (self.bronze, self.silver, self.sessions, self.daily):
            table.publish()
        self.policies.apply()

    def landed_files(self) -> DataFrame:
        """Stream raw rows from the landing zone, excluding migrated files and erased users."""
        landing_stream = stream_events(
            self.warehouse.spark,
            self.settings.landing_path,
            self.settings.multiline,
            self.settings.files_per_batch,
        )
        return self.erased_users.remove_from(
            self.carried_files.remove_from(landing_stream)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current, unmasked contents of all five tables, keyed by name."""
        all_tables = (self.raw, self.bronze, self.silver, self.sessions, self.daily)
        return {table.spec.name: table.read() for table in all_tables}

    def _merge_new_deliveries(self) -> None:
        """Merge pending deliveries. The daily table is written last, so it marks where to resume."""
        last_merged_id, last_loaded_id = (
            -1 if delivery_id is None else delivery_id
            for delivery_id in (self.daily.last_delivery(), self.bronze.last_delivery())
        )
        for delivery_id in range(last_merged_id + 1, last_loaded_id + 1):
            self._merge(delivery_id)

    def _merge(self, delivery_id: int) -> None:
        delivery = Delivery(delivery_id, self.bronze.read_delivery(delivery_id))
        update_sessions(self.warehouse, delivery)
        update_daily_actions(self.warehouse, delivery)

    def _first_copies(self, silver: DataFrame) -> DataFrame:
        """Return deduplicated events, reusing silver for valid ones if all deliveries are new."""
        history = self.bronze.history()
        carryover = history.filter(f"delivery_id = {CARRYOVER_DELIVERY_ID}")
        if self.rule_log.last_delivery() is not None or not carryover.isEmpty():
            return deduplicate(as_events(history))
        return silver.union(get_rejected_events(history)).withColumn(
            "delivery_id", lit(0)
        )

    def _log_run(self, deduplicated_events: DataFrame) -> None:
        self.rule_log.add_run(
            self.bronze_rules, deduplicated_events, self.settings.clock
        )
