"""Parquet tables in a catalog namespace, with atomic writes that isolate readers from failed jobs.

Overwriting Parquet in place leaves a table empty or partially written while the job runs, and
permanently if it fails. Each write therefore goes to its own folder, which becomes visible only
once Spark commits it. Nothing is deleted: `superseded_folders` lists what retention can remove.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.session import get_shuffle_partitions
from clickmill.sources import files

SUCCESS_MARKER = "_SUCCESS"

TARGET_FILE_BYTES = 128 * 1024 * 1024

# IDs and hashes are hex strings: zstd halves their size, while the default codec saves nothing.
COMPRESSION = "zstd"

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class TableSpec:
    """Schema, metadata and file layout of a table.

    `partition_by` sets the partition columns. `sort_by` orders the rows within each file to enable
    data skipping. `key` is the unique key, if any. Delivery tables are bucketed by `bucket_by`, so
    joins on those columns avoid a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    comment: str
    quality: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return to_ddl_schema(self.columns)

    @property
    def description(self) -> str:
        """The DDL clauses that set the comment and quality property of a table or view."""
        quality_property = f"'quality' = {sql_text(self.quality)}"
        return f"COMMENT {sql_text(self.comment)} TBLPROPERTIES ({quality_property})"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Validate that a simple or qualified identifier is safe to use in SQL, and return it."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid catalog name")
    return name


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return True if `folder` has the success marker of a completed `table_writer` write."""
    return bool(files.glob(spark, f"{folder}/{SUCCESS_MARKER}"))


class Warehouse:
    """A catalog namespace (`schema` or `catalog.schema`) and the storage location of its tables.

    Storage is the source of truth and catalog entries are restored from it, so the session's
    catalog need not outlive the application. Each table expects one writer at a time.

    `partition_by` overrides the partition columns of snapshot tables, keyed by table name.
    The warehouse uses its latest generation, if `start_afresh` has created any.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by or {}
        self.namespace = sql_name(namespace)
        self.root = files.qualify_path(spark, location)
        folders = files.glob(spark, f"{self.root}/generation-*")
        self._generation = max(
            (int(folder.rpartition("-")[2]) for folder in folders), default=0
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {sql_text(self.root)}"
        )

    @property
    def location(self) -> str:
        """The folder containing the current generation's tables and streaming checkpoints."""
        return (
            f"{self.root}/generation-{self._generation}"
            if self._generation
            else self.root
        )

    def start_afresh(self, *stream_tables: TableSpec) -> None:
        """Start a new, empty generation. Views keep serving their old rows until republished.

        `stream_tables` have no publish step, so they are unregistered. No files are deleted.
        """
        for table in stream_tables:
            self.free_name(self.name_of(table.name))
        self._generation += 1
        files.make_folder(self.spark, self.location)

    def free_name(self, name: str) -> None:
        """Drop a table or view of this warehouse from the catalog without deleting its files."""
        if not self.spark.catalog.tableExists(name):
            return
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, whose files would go with its name"
            )
        self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def name_behind(self, view: str, version: str) -> str:
        """Return the qualified name of the backing table for one version of a view."""
        return self.name_of(
            f"{view}_{zlib.crc32(self.location.encode()):08x}_{version}"
        )

    def name_of(self, table: str) -> str:
        """Return the qualified name of a table."""
        return f"{self.namespace}.{sql_name(table)}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.location}/progress/{stream_name}"

    def create_table(
        self, name: str, spec: TableSpec, folder: str, buckets: int = 0
    ) -> bool:
        """Register `folder` as the external table `name`. Return False if it already exists."""
        if self.spark.catalog.tableExists(name):
            return False
        files.make_folder(self.spark, folder)
        partitions = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        clustering = (
            f"CLUSTERED BY ({', '.join(spec.bucket_by)}) INTO {buckets} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({spec.schema}) USING parquet "
            f"{partitions} {clustering if buckets else ''} "
            f"LOCATION {sql_text(folder)} {spec.description}"
        )
        return True

    def create_view(self, name: str, spec: TableSpec, query: str) -> None:
        """Create or replace the view `name` from `query` in a single statement."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} {spec.description} AS {query}")


def table_writer(df: DataFrame, spec: TableSpec, buckets: int = 0) -> DataFrameWriter:
    """Return a Parquet writer for `df` that applies the schema and file layout of `spec`."""
    df = df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in spec.columns.items())
    )
    if spec.partition_by:
        # Rebalance to write one file per small partition and split large ones across tasks.
        df = df.hint("rebalance", *spec.partition_by)
    if buckets:
        writer = df.repartition(buckets, *spec.bucket_by).write.bucketBy(
            buckets, *spec.bucket_by
        )
        writer = writer.sortBy(*(spec.sort_by or spec.bucket_by))
    elif spec.sort_by:
        writer = df.sortWithinPartitions(*spec.partition_by, *spec.sort_by).write
    else:
        writer = df.write
    return (
        writer.format("parquet")
        .partitionBy(*spec.partition_by)
        .option("compression", COMPRESSION)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def stream_files(
    spark: SparkSession, folder: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `folder`, oldest first, in size-limited micro-batches.

    The default limit is `TARGET_FILE_BYTES` per shuffle partition.
    """
    limit = bytes_per_batch or get_shuffle_partitions(spark) * TARGET_FILE_BYTES
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=limit, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(folder)


class SnapshotTable:
    """A versioned table that is fully replaced on each refresh.

    Each refresh writes a new backing table and then repoints the view `<name>` to it.
    An existing DataFrame stays pinned to its version, even after newer ones are published.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        partition_by = warehouse.partition_by.get(spec.name, spec.partition_by)
        self.warehouse = warehouse
        self.spec = replace(spec, partition_by=tuple(partition_by))
        self.name = warehouse.name_of(spec.name)

    @property
    def folder(self) -> str:
        """The storage location of the latest version."""
        return self._folder(self._newest())

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        markers = files.glob(
            self.warehouse.spark, f"{self._folder('*')}/{SUCCESS_MARKER}"
        )
        return sorted(int(marker.split("/")[-2][1:]) for marker in markers)

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List folders older than the latest `keep` versions. The change feed needs two."""
        oldest_retained = min(self.versions()[-keep:], default=0)
        return [
            self._folder(version)
            for version in self._attempts()
            if version < oldest_retained
        ]

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version, publish it and return the published table."""
        version = max(self._attempts(), default=0) + 1
        table_writer(df, self.spec).save(self._folder(version))
        self.publish()
        return self.warehouse.spark.table(self.name)

    def publish(self) -> None:
        """Point the catalog view at the latest version, for readers that query it by name."""
        self.warehouse.create_view(self.name, self.spec, self._select(self._newest()))

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.read_version(self._newest())

    def read_version(self, version: int) -> DataFrame:
        """Read a specific version from `versions()`."""
        return self.warehouse.spark.sql(self._select(version))

    def _folder(self, version: int | str) -> str:
        return f"{self.warehouse.location}/{self.spec.name}/v{version}"

    def _newest(self) -> int:
        versions = self.versions()
        if not versions:
            raise LookupError(f"{self.name} has not been stored yet")
        return versions[-1]

    def _attempts(self) -> list[int]:
        folders = files.glob(self.warehouse.spark, self._folder("*"))
        return sorted(int(folder.split("/")[-1][1:]) for folder in folders)

    def _select(self, version: int) -> str:
        spark = self.warehouse.spark
        table = self.warehouse.name_behind(self.spec.name, f"v{version}")
        folder = self._folder(version)
        # An earlier version may have been written with different partition columns.
        stored_spec = replace(
            self.spec, partition_by=files.partition_columns(spark, folder)
        )
        if (
            self.warehouse.create_table(table, stored_spec, folder)
            and stored_spec.partition_by
        ):
            spark.catalog.recoverPartitions(table)
        return f"SELECT {', '.join(self.spec.columns)} FROM {table}"


class StreamTable:
    """An append-only table written by a single stream.

    Readers follow the file sink's log of committed micro-batches, so each row appears exactly once
    and uncommitted files from an interrupted run are ignored. Only the stream can write to that
    log, so seed rows are stored separately and unioned with the streamed rows in a view.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.name = warehouse.name_of(spec.name)

    @property
    def folder(self) -> str:
        """The storage location of the streamed files."""
        return f"{self.warehouse.location}/{self.spec.name}"

    def seed(self, df: DataFrame) -> None:
        """Seed a new table with `df`, replacing any catalog entry with the same name."""
        table_writer(df, self.spec).save(self._seed_folder)
        self.warehouse.free_name(self.name)
        self._register()

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Start a query that appends unprocessed rows from `stream` and stops once caught up."""
        self._register()
        return (
            stream.select(*self.spec.columns)
            .writeStream.format("parquet")
            .option("compression", COMPRESSION)
            .option(
                "checkpointLocation", self.warehouse.progress_folder(self.spec.name)
            )
            .trigger(availableNow=True)
            .start(self.folder)
        )

    def read(self) -> DataFrame:
        """Read the rows committed so far."""
        self.warehouse.spark.catalog.refreshTable(self._register())
        return self.warehouse.spark.table(self.name)

    def read_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the appended rows as a stream. See `stream_files` for micro-batch sizing."""
        return stream_files(
            self.warehouse.spark, self.folder, self.spec.schema, bytes_per_batch
        )

    @property
    def _seed_folder(self) -> str:
        return f"{self.folder}_seed"

    def _register(self) -> str:
        """Register the table if needed and return the name of the stream's sink table."""
        warehouse, spec = self.warehouse, self.spec
        if not is_complete(warehouse.spark, self._seed_folder):
            warehouse.create_table(self.name, spec, self.folder)
            return self.name
        seed, sink = (
            warehouse.name_behind(spec.name, suffix) for suffix in ("seed", "stream")
        )
        warehouse.create_table(seed, spec, self._seed_folder)
        warehouse.create_table(sink, spec, self.folder)
        warehouse.create_view(self.name, spec, f"TABLE {seed} UNION ALL TABLE {sink}")
        return sink
