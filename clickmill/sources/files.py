"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any supported storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that the catalog and writers agree on it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match `pattern`. Intended for version markers, not data files."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Like `glob`, but in descending name order, fetching each path lazily from the JVM."""
    file_system, hadoop_path = _resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a committed folder's size in bytes and file count, excluding the success marker."""
    file_system, hadoop_path = _resolve(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount() - 1


def get_max_file_bytes(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of the largest part file in `folder`."""
    file_system, pattern = _resolve(spark, f"{folder}/part-*")
    return max(
        (status.getLen() for status in file_system.globStatus(pattern)), default=0
    )


def set_mtimes_in_task_order(spark: SparkSession, folder: str) -> None:
    """Set the part files' modification times so that streams read them in task order."""
    file_system, pattern = _resolve(spark, f"{folder}/part-*")
    for status in file_system.globStatus(pattern):
        path = status.getPath()
        file_system.setTimes(path, (int(path.getName().split("-")[1]) + 1) * 1_000, -1)


def partition_columns(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Infer a table's partition columns from its folder layout, outermost first."""
    file_system, pattern = _resolve(spark, f"{folder}/*=*")
    subfolders = file_system.globStatus(pattern)
    if not subfolders:
        return ()
    first_path = subfolders[0].getPath()
    return (
        first_path.getName().partition("=")[0],
        *partition_columns(spark, first_path.toString()),
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under `parent` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
