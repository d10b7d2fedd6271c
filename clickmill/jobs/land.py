"""Append a run's events to a landing zone with existing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.plans.landing_audits import next_batch_numbers
from clickmill.sources.files import make_folder
from clickmill.sources.landing import BATCHES_PER_RUN, append_batches, list_entries


def land_new_batches(
    events: DataFrame,
    landing_path: str,
    entries: DataFrame | None = None,
    batches: int = BATCHES_PER_RUN,
) -> int:
    """Land events under the next free batch numbers, and return the first of those.

    `entries` is the zone's listing, where storage keeps an inventory; otherwise it is listed now.
    """
    if entries is None:
        make_folder(events.sparkSession, landing_path)
        entries = list_entries(events.sparkSession, landing_path)
    next_batch = next_batch_numbers(entries).first()
    first_batch_number = next_batch.next_index if next_batch else 0
    append_batches(events, landing_path, first_batch_number, batches)
    return first_batch_number
