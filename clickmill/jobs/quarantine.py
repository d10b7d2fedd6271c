"""Quarantine rows that fail data quality rules so that upstream producers can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.plans.audits import with_validation_result
from clickmill.sources.warehouse import SnapshotTable, TableSpec, Warehouse
from clickmill.tables import RAW_EVENTS

ACCEPTED_EVENTS = TableSpec(
    name="accepted_events",
    columns=RAW_EVENTS.columns,
    comment="Delivered records that pass every quality rule; repeats included",
    quality="bronze",
)

QUARANTINED_EVENTS = TableSpec(
    name="quarantined_events",
    columns={**RAW_EVENTS.columns, "layer": "string", "failed_rules": "string"},
    comment="Delivered records that fail a quality rule, with the layer and the rules",
    quality="quarantine",
)


def quarantine_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write each raw row to the accepted or quarantine table and return the quarantined rows."""
    validated = with_validation_result(raw)
    is_rejected = col("layer").isNotNull()
    SnapshotTable(warehouse, ACCEPTED_EVENTS).replace(validated.filter(~is_rejected))
    return SnapshotTable(warehouse, QUARANTINED_EVENTS).replace(
        validated.filter(is_rejected)
    )
