"""Backfill a streaming job by replaying stored records in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, percentile_approx, unix_seconds

from clickmill.session import get_shared_folder
from clickmill.sources.files import set_mtimes_in_task_order, temporary_folder
from clickmill.sources.warehouse import UNLIMITED_FILE_AGE_OPTIONS, COMPRESSION

REPLAY_BATCHES = 3

# Small row groups allow each replay batch file to be split across several tasks.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(raw: DataFrame, instalments: int = REPLAY_BATCHES) -> Iterator[DataFrame]:
    """Yield `instalments` streams over the same feed, each including one more batch of `raw`.

    A job run on each stream in turn resumes from its checkpoint, as it would on a schedule.
    Batches are roughly equal in size and ordered by `generation_time`, nulls first.
    The feed is a temporary copy of `raw` that is deleted as soon as iteration ends.
    """
    spark = raw.sparkSession
    reader = spark.readStream.schema(raw.schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    with temporary_folder(spark, get_shared_folder(spark)) as replay_folder:
        (
            raw.withColumn("instalment", _assign_replay_batch(raw, instalments))
            .write.option("parquet.block.size", ROW_GROUP_BYTES)
            .partitionBy("instalment")
            .parquet(replay_folder, mode="append", compression=COMPRESSION)
        )
        for num_batches in range(1, instalments + 1):
            batch_ids = ",".join(map(str, range(num_batches)))
            yield reader.parquet(f"{replay_folder}/instalment={{{batch_ids}}}")


@contextmanager
def in_arrival_order(raw: DataFrame) -> Iterator[str]:
    """Yield a temporary folder with a copy of `raw` that a file stream reads in arrival order.

    Records with a null `generation_time` are ordered by event time instead.
    """
    spark = raw.sparkSession
    arrival = coalesce(unix_seconds("generation_time"), "event_date")
    with temporary_folder(spark, get_shared_folder(spark)) as replay_folder:
        raw.repartitionByRange(arrival, "event_id").write.parquet(
            replay_folder, mode="append"
        )
        set_mtimes_in_task_order(spark, replay_folder)
        yield replay_folder


def _assign_replay_batch(raw: DataFrame, num_batches: int) -> Column:
    """Return each row's zero-based replay batch ID, binned by arrival time quantile."""
    arrival = "unix_micros(generation_time)"
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        raw.agg(
            percentile_approx(expr(arrival), probabilities, 50 * num_batches)
        ).first()[0]
        or []
    )
    cases = (
        f"WHEN {arrival} <= {cutoff} THEN {i}" for i, cutoff in enumerate(quantiles)
    )
    return expr(
        f"CASE WHEN {arrival} IS NULL THEN 0 {' '.join(cases)} ELSE {num_batches - 1} END"
    )
