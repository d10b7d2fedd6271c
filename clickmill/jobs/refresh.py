"""Fully refresh silver and gold from their upstream layers, so late data is always included."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from clickmill.functions.events import HASHED_FIELDS, has_separator, row_hash
from clickmill.operators.changes import (
    as_deletes,
    as_inserts,
    diff,
    split_by_shared_keys,
    drop_unchanged_groups,
)
from clickmill.plans import gold
from clickmill.plans.layers import to_silver_all_columns
from clickmill.session import run_concurrently
from clickmill.sources.deliveries import DeliveryTable
from clickmill.sources.warehouse import SnapshotTable, TableSpec, Warehouse
from clickmill.tables import DAILY_ACTIONS, SILVER_CONTENT, SILVER_EVENTS, USER_SESSIONS

SILVER_CHANGES = TableSpec(
    name="silver_event_changes",
    columns={"change_type": "string", **SILVER_CONTENT},
    comment="What each refresh of silver inserted, deleted and updated",
    quality="silver",
    key=("row_hash", "change_type"),
)


def refresh_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Replace the silver table and return it."""
    return SnapshotTable(warehouse, SILVER_EVENTS).replace(
        to_silver_all_columns(bronze)
    )


def refresh_sessions(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Replace the session table and return it."""
    return SnapshotTable(warehouse, USER_SESSIONS).replace(gold.user_sessions(silver))


def refresh_daily_actions(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Replace the daily table and return it."""
    return SnapshotTable(warehouse, DAILY_ACTIONS).replace(gold.daily_actions(silver))


def refresh_gold(warehouse: Warehouse, silver: DataFrame) -> list[DataFrame]:
    """Replace the session and daily tables concurrently and return them."""
    jobs = (
        partial(job, warehouse, silver)
        for job in (refresh_sessions, refresh_daily_actions)
    )
    return run_concurrently(warehouse.spark, *jobs)


def refresh_all(warehouse: Warehouse, bronze: DataFrame) -> list[DataFrame]:
    """Replace silver, rebuild the session and daily tables from it, and return all three."""
    silver = refresh_silver(warehouse, bronze)
    return [silver, *refresh_gold(warehouse, silver)]


def publish_silver_changes(warehouse: Warehouse, since: int | None = None) -> DataFrame:
    """Write and return the changes between silver's last published version and its latest one.

    The changes are appended to `SILVER_CHANGES` with the version number as the delivery ID. If a
    run fails before publishing, the next delivery covers its refresh, so the feed has no gaps.
    The first delivery inserts every row, unless consumers start from the version `since`.
    """
    silver = SnapshotTable(warehouse, SILVER_EVENTS)
    feed = DeliveryTable(warehouse, SILVER_CHANGES)
    published_version = feed.last_delivery() or since
    latest_version = silver.versions()[-1]
    snapshot = silver.read_version(latest_version).select(*SILVER_CONTENT)
    if published_version is None:
        feed.append(as_inserts(snapshot), latest_version)
    else:
        feed.append(
            diff_silver(silver.read_version(published_version), snapshot),
            latest_version,
        )
    return feed.read_delivery(latest_version)


def diff_silver(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `diff` of two silver snapshots, comparing only rows from changed source files.

    An event found in only one snapshot becomes a delete or an insert without being shuffled.
    When no hashed field contains the "|" separator, the fields identify an event just as its hash
    does. The hash, a third of the row size, is then dropped before the shuffle and recomputed for
    the changed rows.
    """
    snapshots = drop_unchanged_groups(
        old, new.select(*SILVER_CONTENT), "source_filename"
    )
    snapshots, (deleted, inserted) = split_by_shared_keys(*snapshots, "row_hash")
    without_separator = (
        df.filter(~has_separator()).drop("row_hash") for df in snapshots
    )
    separator_diff = diff(
        *(df.filter(has_separator()) for df in snapshots), SILVER_EVENTS.key
    )
    changes = separator_diff.unionByName(
        diff(*without_separator, HASHED_FIELDS).withColumn("row_hash", row_hash())
    )
    return changes.union(as_deletes(deleted)).union(as_inserts(inserted))
