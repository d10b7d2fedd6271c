"""Update silver and gold incrementally per delivery, producing the same result as a full rebuild.

Every step reads the tables as of the previous delivery and writes one partition, so replaying a
delivery or retrying an interrupted one is idempotent. The tables are published under the same
names as those that `jobs.refresh` rebuilds, so a warehouse uses one or the other.

State tables are bucketed by their lookup key. Only the delivery and the stored rows that it
affects are shuffled, regardless of its size or lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    row_number,
    struct,
    when,
)

from clickmill.functions.clock import SESSION_SECONDS, add_seconds
from clickmill.functions.events import DEDUP_KEY, action_bit, has_separator, is_action
from clickmill.jobs.silver_log import (
    DEDUP_KEY_COLUMNS,
    Delivery,
    UnorderedSilverLog,
    merge_silver,
)
from clickmill.operators.changes import is_insert_or_postimage, as_deletes, as_inserts
from clickmill.operators.expectations import all_pass
from clickmill.plans import conversion, engagement, gold
from clickmill.plans.layers import (
    DEDUP_ORDER_COLUMNS,
    SILVER_RULES,
    as_events,
    dedup_order,
    deduplicate_events,
)
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.sources.warehouse import TableSpec, Warehouse
from clickmill.tables import DAILY_ACTIONS, SESSION_KEY, SILVER_EVENTS, USER_SESSIONS

# A user's 30-minute window across platforms. Bucketing by it avoids skew from very active users.
_SESSION_WINDOW_KEY = ("user_id", "session_start")

# The grouping key for the signed event counts in `DAILY_USER_ACTIONS`.
_DAILY_USER_ACTION_KEY = (*DAILY_ACTIONS.key, "user_id")

_IS_EMPTY = "event_count = 0"


def _silver_columns(*names: str) -> dict[str, str]:
    return {name: SILVER_EVENTS.columns[name] for name in names}


EVENT_COPIES = TableSpec(
    name="silver_event_copies",
    columns={
        **DEDUP_KEY_COLUMNS,
        **_silver_columns(
            "user_id", "event_type", "event_timestamp", *DEDUP_ORDER_COLUMNS
        ),
        "is_valid": "boolean",
    },
    comment="What sessions need of each delivery's first copy of each event",
    quality="silver",
    bucket_by=DEDUP_KEY,
)

SESSION_LEDGER = TableSpec(
    name="session_ledger",
    columns={
        **_silver_columns("user_id", "platform", "event_timestamp", "event_type"),
        "session_start": "timestamp",
        "events": "bigint",
    },
    comment="The events that each delivery added to or took from a session, per second and action",
    quality="silver",
    bucket_by=_SESSION_WINDOW_KEY,
)

SHOPPING_EVENTS = TableSpec(
    name="silver_shopping_events",
    columns={
        **_silver_columns(
            "event_id", "user_id", "event_type", "event_timestamp", "uri"
        ),
        "session_start": "timestamp",
    },
    comment="Each cart event and purchase once",
    quality="silver",
    key=(*_SESSION_WINDOW_KEY, "event_timestamp", "event_type", "event_id", "uri"),
    bucket_by=_SESSION_WINDOW_KEY,
)

DAILY_USER_ACTIONS = TableSpec(
    name="daily_user_actions",
    columns={
        "event_date": "date",
        "event_type": "string",
        "user_id": "string",
        "events": "bigint",
    },
    comment="The events that each delivery added or removed, per day, action and user",
    quality="silver",
    bucket_by=_DAILY_USER_ACTION_KEY,
)

SESSION_SUMMARIES = TableSpec(
    name="session_summaries",
    columns={
        "user_id": "string",
        "platform": "string",
        "session_start": "timestamp",
        "first_event": "timestamp",
        "last_event": "timestamp",
        "event_count": "bigint",
        "action_bits": "int",
        "purchase_count": "bigint",
        "add_to_cart_count": "bigint",
    },
    comment="The half hours that visits are made of",
    quality="silver",
    key=SESSION_KEY,
    bucket_by=("user_id",),
)

SESSION_PARTS = TableSpec(
    name="session_parts",
    columns=SESSION_SUMMARIES.columns,
    comment="What each delivery added to each session",
    quality="silver",
    bucket_by=_SESSION_WINDOW_KEY,
)

VISITS = TableSpec(
    name="gold_visits",
    columns={
        "user_id": "string",
        "platform": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "purchase_count": "bigint",
    },
    comment="Each user's visits per platform, ended by 30 idle minutes",
    quality="gold",
    key=SESSION_KEY,
    bucket_by=("user_id",),
)

USER_TOTALS = TableSpec(
    name="gold_user_totals",
    columns={
        "user_id": "string",
        "event_count": "bigint",
        "add_to_cart_count": "bigint",
        "purchase_count": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "last_action": "string",
    },
    comment="Each user's totals and latest action",
    quality="gold",
    key=("user_id",),
    bucket_by=("user_id",),
)

CART_MATCHES = TableSpec(
    name="gold_cart_matches",
    columns={
        "event_id": "string",
        "user_id": "string",
        "uri": "string",
        "purchased_at": "timestamp",
        "cart_events": "bigint",
        "last_cart_at": "timestamp",
    },
    comment="Each purchase with its user's cart events of the half hour before",
    quality="gold",
    key=("event_id", "user_id", "uri", "purchased_at"),
    sort_by=("purchased_at",),
)


def update_sessions(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery into silver and upsert the sessions with new events, regardless of age."""
    delivery_id = delivery.number
    parts_table = DeliveryTable(warehouse, SESSION_PARTS)
    parts_table.append(
        gold.session_summaries(merge_silver(warehouse, delivery)), delivery_id
    )
    summaries = _aggregate_changed_sessions(
        parts_table.touched_by(delivery_id), delivery_id
    )
    UpsertTable(warehouse, USER_SESSIONS).upsert(
        gold.format_sessions(summaries), delivery_id
    )


def update_sessions_in_any_order(warehouse: Warehouse, delivery: Delivery) -> None:
    """Update sessions like `update_sessions`, allowing duplicates to arrive out of order.

    A late, higher-priority duplicate moves the event to the session for that duplicate's platform.
    Sessions left empty are deleted.
    """
    sessions = gold.format_sessions(_update_summaries_from_copies(warehouse, delivery))
    UpsertTable(warehouse, USER_SESSIONS).upsert(
        sessions, delivery.number, delete_if=_IS_EMPTY
    )


def update_visits(warehouse: Warehouse, delivery: Delivery) -> None:
    """Insert, extend, merge or split the visits around the sessions that a delivery changes."""
    delivery_id = delivery.number
    summaries = UpsertTable(warehouse, SESSION_SUMMARIES)
    summaries.upsert(
        _update_summaries_from_copies(warehouse, delivery),
        delivery_id,
        delete_if=_IS_EMPTY,
    )

    visits = UpsertTable(warehouse, VISITS)
    changed = summaries.read_delivery(delivery_id)
    start = col("session_start")
    end = col("session_end")
    padded_ranges = _select_time_ranges(
        changed, *(add_seconds("session_start", n * SESSION_SECONDS) for n in (-1, 2))
    )
    stale_visits = _read_overlapping_rows(
        visits, delivery_id - 1, (start, end), padded_ranges
    )
    rebuild_ranges = padded_ranges.union(_select_time_ranges(stale_visits, start, end))
    sessions = _read_overlapping_rows(
        summaries, delivery_id, (col("first_event"), col("last_event")), rebuild_ranges
    )
    visits.replace(stale_visits, engagement.visits(sessions), delivery_id)


def update_daily_actions(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery into silver and update the daily table for the dates with new events."""
    apply_silver_changes(
        warehouse, as_inserts(merge_silver(warehouse, delivery)), delivery.number
    )


def update_daily_actions_in_any_order(warehouse: Warehouse, delivery: Delivery) -> None:
    """Update the daily table like `update_daily_actions`, allowing out-of-order duplicates."""
    added, retracted = UnorderedSilverLog(warehouse).merge(delivery)
    apply_silver_changes(
        warehouse, as_inserts(added).union(as_deletes(retracted)), delivery.number
    )


def apply_silver_changes(
    warehouse: Warehouse, changes: DataFrame, delivery_id: int
) -> None:
    """Update the daily table using only one delivery of silver's change feed.

    Distinct user counts are not additive, so a ledger stores signed event counts per day, action
    and user. A user is counted as long as their net count is positive.
    """
    ledger = DeliveryTable(warehouse, DAILY_USER_ACTIONS)
    signed_count = F.sum(when(is_insert_or_postimage(), 1).otherwise(-1)).alias(
        "events"
    )
    ledger.append(
        changes.groupBy(*_DAILY_USER_ACTION_KEY)
        .agg(signed_count)
        .filter("events != 0"),
        delivery_id,
    )

    daily_table = UpsertTable(warehouse, DAILY_ACTIONS)
    new_entries = ledger.read_delivery(delivery_id)
    affected_dates = new_entries.select("event_date").distinct()
    existing = daily_table.read(delivery_id - 1).join(
        affected_dates, "event_date", "left_semi"
    )
    deltas = _compute_daily_deltas(ledger.touched_by(delivery_id), delivery_id)
    counts = (
        deltas.unionByName(existing.select(*deltas.columns))
        .groupBy(*DAILY_ACTIONS.key)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("unique_users").alias("unique_users"),
        )
    )
    daily_table.upsert(gold.with_daily_shares(counts), delivery_id, delete_if=_IS_EMPTY)


def update_user_totals(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery into silver and add its new events to the stored per-user totals.

    First-seen and last-seen values cannot be reversed incrementally, so in the rare case that an
    event is retracted, its user's totals are recomputed from silver.
    """
    silver = UnorderedSilverLog(warehouse)
    totals_table = UpsertTable(warehouse, USER_TOTALS)
    added, retracted = silver.merge(delivery)
    previous_totals = totals_table.matching(added, delivery.number - 1).select(
        *USER_TOTALS.columns
    )
    updates = engagement.compute_user_totals(added, previous_totals)
    if not retracted.isEmpty():
        users = retracted.select("user_id").distinct()
        remaining = silver.read(delivery.number).join(users, "user_id", "left_semi")
        recomputed = users.join(
            engagement.compute_user_totals(remaining), "user_id", "left"
        ).fillna(0)
        updates = updates.join(users, "user_id", "left_anti").unionByName(recomputed)
    totals_table.upsert(updates, delivery.number, delete_if=_IS_EMPTY)


def update_cart_matches(warehouse: Warehouse, delivery: Delivery) -> None:
    """Match new purchases with earlier cart events, and stored purchases with late cart events."""
    shopping_table = UpsertTable(warehouse, SHOPPING_EVENTS)
    added, retracted = UnorderedSilverLog(warehouse).merge(delivery)
    changes = as_inserts(added).union(as_deletes(retracted))
    shopping_changes = gold.with_session_start(
        changes.filter(conversion.is_shopping_event())
    )
    shopping_table.apply(shopping_changes, delivery.number)

    def read_nearby_events(action: str, *window_offsets: int) -> DataFrame:
        shifts = (
            offset * conversion.CART_LOOKBACK_SECONDS for offset in window_offsets
        )
        starts = array(*(add_seconds("session_start", shift) for shift in shifts))
        windows = shopping_changes.select(
            "user_id", explode(starts).alias("session_start")
        )
        return shopping_table.matching(windows, delivery.number).filter(
            is_action(action)
        )

    # A change affects purchases in its 30-minute window and the next; each looks back one window.
    purchases = read_nearby_events("purchase", 0, 1)
    carts = read_nearby_events("add_to_cart", -1, 0, 1)
    matches = as_inserts(conversion.carts_before_purchases(purchases, carts))
    retracted_purchases = retracted.filter(is_action("purchase"))
    deletes = as_deletes(
        retracted_purchases.withColumnRenamed("event_timestamp", "purchased_at")
    )
    match_changes = matches.unionByName(deletes, allowMissingColumns=True)
    UpsertTable(warehouse, CART_MATCHES).apply(match_changes, delivery.number)


def _compute_daily_deltas(entries: DataFrame, delivery_id: int) -> DataFrame:
    """Return a delivery's event and distinct-user deltas, one row per day, action and user."""
    net_count = F.sum("events")
    event_delta = F.sum(when(col("delivery_id") == delivery_id, col("events")))
    user_delta = (net_count > 0).cast("int") - (net_count - event_delta > 0).cast("int")
    grouped = entries.groupBy(*_DAILY_USER_ACTION_KEY)
    return grouped.agg(
        event_delta.alias("event_count"), user_delta.alias("unique_users")
    ).drop("user_id")


def _aggregate_changed_sessions(partials: DataFrame, delivery_id: int) -> DataFrame:
    """Merge the partial aggregates of each session changed by the given delivery."""
    latest_delivery = F.max("delivery_id").alias("newest")
    summaries = partials.groupBy(*SESSION_KEY).agg(
        *gold.session_merge_aggregates(), latest_delivery
    )
    return summaries.filter(f"newest = {delivery_id}")


def _update_summaries_from_copies(
    warehouse: Warehouse, delivery: Delivery
) -> DataFrame:
    """Record a delivery's deduplication deltas and re-aggregate the affected sessions."""
    delivery_id = delivery.number
    copies, ledger = (
        DeliveryTable(warehouse, spec) for spec in (EVENT_COPIES, SESSION_LEDGER)
    )
    events = as_events(delivery.bronze).withColumn("is_valid", all_pass(SILVER_RULES))
    # An invalid row can only duplicate a valid one if a field contains the "|" separator.
    copies.append(
        deduplicate_events(events.filter(col("is_valid") | has_separator())),
        delivery_id,
    )

    ledger_key = (*SESSION_KEY, "event_timestamp", "event_type")
    deltas = _compute_dedup_deltas(copies.touched_by(delivery_id), delivery_id)
    new_entries = (
        gold.with_session_start(deltas)
        .groupBy(*ledger_key)
        .agg(F.sum("events").alias("events"))
    )
    ledger.append(new_entries.filter("events != 0"), delivery_id)

    count = col("events")
    net_counts = (
        ledger.touched_by(delivery_id)
        .groupBy(*ledger_key)
        .agg(F.sum(count).alias("events"), F.max("delivery_id").alias("delivery_id"))
    )
    metrics = {
        "first_event": when(count > 0, col("event_timestamp")),
        "last_event": when(count > 0, col("event_timestamp")),
        "action_bits": when(count > 0, action_bit()),
        "event_count": count,
        "purchase_count": count * is_action("purchase").cast("int"),
        "add_to_cart_count": count * is_action("add_to_cart").cast("int"),
    }
    return _aggregate_changed_sessions(net_counts.withColumns(metrics), delivery_id)


def _compute_dedup_deltas(candidates: DataFrame, delivery_id: int) -> DataFrame:
    """Return `events` deltas: 1 for a new top-ranked row, -1 for the stored row it supersedes."""
    window = Window.partitionBy(*DEDUP_KEY).orderBy(*dedup_order(), "delivery_id")
    ranked = candidates.withColumns(
        {
            "place": row_number().over(window),
            "winner": first("delivery_id").over(window),
        }
    )
    changed = ranked.filter(f"winner = {delivery_id} AND place <= 2 AND is_valid")
    return changed.withColumn("events", expr("if(place = 1, 1, -1)"))


def _select_time_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.select("user_id", "platform", start.alias("first"), end.alias("last"))


def _read_overlapping_rows(
    table: UpsertTable,
    max_delivery_id: int,
    row_range: tuple[Column, Column],
    ranges: DataFrame,
) -> DataFrame:
    """Read rows whose `row_range` overlaps the min/max bounds of `ranges` per user and platform."""
    user_bounds = (
        ranges.groupBy("user_id", "platform")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("user_id")
        .agg(collect_list(struct("platform", "first", "last")).alias("hulls"))
    )

    def overlaps_bounds(bounds: Column) -> Column:
        overlaps = (row_range[0] <= bounds["last"]) & (row_range[1] >= bounds["first"])
        return bounds["platform"].eqNullSafe(col("platform")) & overlaps

    candidates = table.matching(user_bounds, max_delivery_id).join(
        user_bounds, "user_id"
    )
    return candidates.filter(exists("hulls", overlaps_bounds)).select(
        *table.spec.columns
    )
