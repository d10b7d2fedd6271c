"""Run batch logic on each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmill.jobs.silver_log import Delivery
from clickmill.sources.warehouse import Warehouse

Update = Callable[[Warehouse, Delivery], object]


def for_each_micro_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    action: Callable[[DataFrame, int], None],
) -> None:
    """Call `action` with the DataFrame and ID of each available micro-batch, then stop.

    The checkpoint is stored under `name`. After a failure Spark retries the last micro-batch with
    the same ID and rows, so `action` must be idempotent. If `stream` is stateful, `action` must
    also consume every row on each call, or Spark cannot commit the state.
    """
    (
        stream.writeStream.foreachBatch(action)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def apply_incremental_updates(
    warehouse: Warehouse, bronze: DataFrame, *updates: Update
) -> None:
    """Apply `jobs.incremental` functions to a bronze stream, one delivery per micro-batch.

    There is no watermark, because duplicates and late events arrive months apart and none may be
    dropped. State is persisted in tables rather than in the executors' state store.
    Pass the same `updates` on every run: one added later will not see the earlier events.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(batch_id, batch_df)
        for update in updates:
            update(warehouse, delivery)

    for_each_micro_batch(warehouse, "deliveries", bronze, process_batch)
