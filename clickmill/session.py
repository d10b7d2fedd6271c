"""Spark session utilities: configuration, concurrent jobs and checkpointing."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed joins and writes, and uses runtime statistics to decide what to broadcast.
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's call site costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An incremental update has more plans than the default 100 entries, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Opt-in settings for local mode, where fixed overhead outweighs the actual work. The library
# never leaves them set on a session, and they do not affect results.
LOCAL_TUNING = {
    # Avoid launching one task per folder during file listing.
    LISTING_SETTING: "8",
    # Avoid a new class loader, and the resulting codegen, for every streaming run.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid recompiling identical generated code for each occurrence in a plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid running several shell commands for every streaming checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; `settings` override them."""
    builder = SparkSession.builder.appName("clickmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_SETTING))


@contextmanager
def with_defaults(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which all executors can access.

    Only a local session may fall back to a temporary folder: on a cluster it would be
    inaccessible to other nodes and lost with the driver.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but uses Parquet for column pruning and accurate size statistics."""
    spark = df.sparkSession
    folder = f"{make_scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently to improve executor utilization.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
