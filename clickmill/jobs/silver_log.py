"""Store silver as an append-only log of deliveries, bucketed by the deduplication key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from clickmill.functions.events import DEDUP_KEY, dedup_key, fields_fingerprint
from clickmill.operators.expectations import all_pass
from clickmill.plans.layers import (
    DEDUP_ORDER_COLUMNS,
    SILVER_RULES,
    as_events,
    deduplicate_events,
)
from clickmill.sources.deliveries import DeliveryTable
from clickmill.sources.warehouse import Warehouse
from clickmill.tables import SILVER_EVENTS

DEDUP_KEY_COLUMNS = dict(zip(DEDUP_KEY, ("bigint", "binary")))

_KEY_MATCH_CONDITION = " AND ".join(f"old.{name} = new.{name}" for name in DEDUP_KEY)
_EARLIER_DUPLICATE_CONDITION = (
    f"{_KEY_MATCH_CONDITION} AND old.delivery_id < new.delivery_id"
)


@dataclass(frozen=True)
class Delivery:
    """A batch of bronze rows that arrive together. `number` increases with each delivery."""

    number: int
    bronze: DataFrame


class SilverLog(DeliveryTable):
    """A log of deduplicated silver events and their dedup keys. Readers see only valid rows.

    Invalid rows are retained so that their later duplicates are detected, as in a full rebuild.
    """

    bookkeeping_columns = {**DEDUP_KEY_COLUMNS, "is_valid": "boolean"}
    visible_if = "is_valid"

    def __init__(self, warehouse: Warehouse, name: str = SILVER_EVENTS.name) -> None:
        super().__init__(
            warehouse, replace(SILVER_EVENTS, name=name, bucket_by=DEDUP_KEY)
        )

    def unseen(self, delivery: Delivery) -> DataFrame:
        """Deduplicate a delivery and return the events whose key is not in any earlier delivery."""
        events = as_events(delivery.bronze)
        existing = self.matching(events.withColumns(dedup_key()), delivery.number - 1)
        new_events = deduplicate_events(events).join(
            existing.hint("shuffle_hash"), list(DEDUP_KEY), "left_anti"
        )
        return new_events.withColumn("is_valid", all_pass(SILVER_RULES))


class UnorderedSilverLog(SilverLog):
    """A silver log for feeds in which a higher-priority duplicate may arrive late.

    Such a duplicate nearly always has the same hashed fields as the stored row. It is then marked
    as a `repeat`, and readers see no change. However, if a field contains the "|" separator, a row
    with a different user or timestamp, or an invalid row, can have the same hash. That duplicate
    is marked as a `correction` and supersedes the earlier rows with its key.
    """

    bookkeeping_columns = {
        **SilverLog.bookkeeping_columns,
        "fields": "bigint",
        "role": "string",
    }
    visible_if = "is_valid AND role != 'repeat'"
    corrects_if = "role = 'correction'"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "silver_stream_events")

    def unseen(self, delivery: Delivery) -> DataFrame:
        """Return deduplicated events that are new or outrank all stored duplicates, with a `role`."""
        events = as_events(delivery.bronze)
        existing = self.matching(events.withColumns(dedup_key()), delivery.number - 1)
        top_ranked = existing.groupBy(*DEDUP_KEY).agg(
            F.min(struct(_dedup_rank(), "fields")).alias("stored")
        )
        stored = col("stored")
        fingerprint = fields_fingerprint()
        role = when(stored.isNull(), "new").when(
            stored["fields"] == fingerprint, "repeat"
        )
        return (
            deduplicate_events(events)
            .join(top_ranked.hint("shuffle_hash"), list(DEDUP_KEY), "left")
            .filter(stored.isNull() | (_dedup_rank() < stored["rank"]))
            .withColumns({"fields": fingerprint, "role": role.otherwise("correction")})
            .withColumn("is_valid", all_pass(SILVER_RULES))
        )

    def merge(self, delivery: Delivery) -> tuple[DataFrame, DataFrame]:
        """Append a delivery and return the added and retracted events."""
        self.append(self.unseen(delivery), delivery.number)
        stored = self.read_delivery(delivery.number)
        added = stored.filter(self.visible_if)
        corrections = stored.filter(self.corrects_if)
        # limit(0) lets Spark optimize away downstream operations on the empty relation.
        retracted = added.limit(0)
        if not corrections.isEmpty():
            retracted = self._current(self.matching(corrections, delivery.number - 1))
        return added.select(*self.spec.columns), retracted.select(*self.spec.columns)

    def _current(self, stored: DataFrame, parts: Sequence = ()) -> DataFrame:
        visible = stored.filter(self.visible_if)
        corrections = stored.filter(self.corrects_if)
        if corrections.isEmpty():
            return visible
        return visible.alias("old").join(
            corrections.alias("new"), expr(_EARLIER_DUPLICATE_CONDITION), "left_anti"
        )

    def _view_query(self, log_table: str) -> str:
        return f"""
            SELECT {", ".join(self.spec.columns)}
            FROM {log_table} old ANTI JOIN (SELECT * FROM {log_table} WHERE {self.corrects_if}) new ON {_EARLIER_DUPLICATE_CONDITION}
            WHERE {self.visible_if}"""


def merge_silver(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Insert new events into silver and return the valid ones. Existing events are never updated."""
    silver = SilverLog(warehouse)
    silver.append(silver.unseen(delivery), delivery.number)
    stored = silver.read_delivery(delivery.number)
    return stored.filter(silver.visible_if).select(*SILVER_EVENTS.columns)


def _dedup_rank() -> Column:
    """Build a struct sort key that matches `dedup_order`; lower values take precedence."""
    sort_keys = (
        (isnull(name).alias(f"lacks_{name}"), name) for name in DEDUP_ORDER_COLUMNS
    )
    return struct(*(column for pair in sort_keys for column in pair)).alias("rank")
