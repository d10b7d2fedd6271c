"""Tables loaded incrementally in numbered deliveries, such as micro-batches or nightly runs.

Each delivery is one immutable partition. Writes are therefore idempotent, their cost scales with
the delivery rather than the table, and earlier snapshots stay readable.

Compaction (`fold`) merges the latest partitions into one, which starts a new partition log. Only
the latest log is listed, so file counts and listing costs scale with table size rather than age.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from clickmill.operators.changes import UPDATE_PREIMAGE, DELETE, diff
from clickmill.operators.ordering import first_per_group
from clickmill.session import get_shuffle_partitions
from clickmill.sources import files
from clickmill.sources.warehouse import (
    SUCCESS_MARKER,
    TARGET_FILE_BYTES,
    TableSpec,
    Warehouse,
    sql_text,
    table_writer,
)

FOLD_AFTER_DELIVERIES = 32

# Number of compacted segments with large files that may coexist. Each adds a listing to reads.
STANDING_FOLDS = 8

_PART_PATH = re.compile(r"/log=(\d+)/through=(-?\d+)/attempt=(\d+)_(\d+)_(\w+)/\w+$")


class _Segment(NamedTuple):
    """The output of one write. Each attempt has its own folder, which isolates failed writes.

    A segment holds the deliveries after the previous segment, up to and including `through`. For
    a compacted segment, `follows` is the earlier log whose first segment precedes it, or 0 if it
    holds the whole table.
    """

    log: int
    through: int
    follows: int
    buckets: int
    attempt: str = ""


class DeliveryTable:
    """An append-only table, with one catalog table per log and a view `<name>` over the latest.

    With `bucket_by`, the bucket count is the number of shuffle partitions in the session that
    first wrote the table or last fully compacted it.
    """

    bookkeeping_columns: dict[str, str] = {}
    visible_if = "true"
    replaces_rows = False

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.name = warehouse.name_of(spec.name)
        columns = {**spec.columns, **self.bookkeeping_columns, "delivery_id": "bigint"}
        # Late events span most days, so partitioning by delivery and day would create tiny files.
        self._file_spec = replace(spec, columns=columns, partition_by=())
        self._log_spec = replace(
            spec, columns={**columns, "through": "bigint"}, partition_by=("through",)
        )

    def append(self, df: DataFrame, delivery_id: int) -> None:
        """Append a delivery unless it is already stored. Delivery IDs must be increasing."""
        with self.appending() as append:
            append(df, delivery_id)

    @contextmanager
    def appending(self) -> Iterator[Callable[[DataFrame, int], None]]:
        """Yield an `append` for multiple deliveries that share one listing and one catalog update.

        The update also publishes deliveries left unpublished by an interrupted run. Only the first
        new delivery can trigger compaction, so a long series never waits to rewrite its own rows.
        """
        segments = self._live_parts()
        needs_compaction = (
            sum(segment.log == segments[-1].log for segment in segments)
            >= FOLD_AFTER_DELIVERIES
        )

        def append(df: DataFrame, delivery_id: int) -> None:
            nonlocal needs_compaction
            if segments and delivery_id <= segments[-1].through:
                covering_segment = next(
                    segment for segment in segments if segment.through >= delivery_id
                )
                if covering_segment.through != delivery_id and not self._is_fold(
                    covering_segment, segments
                ):
                    raise ValueError(
                        f"{self.name} is already past delivery {delivery_id}"
                    )
                return
            if needs_compaction:
                self.fold()
                segments[:], needs_compaction = self._live_parts(), False
            new_segment = _Segment(
                segments[-1].log if segments else 1,
                delivery_id,
                0,
                self._buckets(segments),
            )
            segments.append(
                self._write(df.withColumn("delivery_id", lit(delivery_id)), new_segment)
            )

        yield append
        self._publish(segments)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot as of delivery `through`."""
        segments = self._live_parts(through)
        return self._current(self._scan(segments), segments).select(*self.spec.columns)

    def history(self, after: int | None = None) -> DataFrame:
        """Return the rows stored since delivery `after`, with metadata and `delivery_id`."""
        segments = [
            segment
            for segment in self._live_parts()
            if after is None or segment.through > after
        ]
        return self._scan(segments).filter(
            "true" if after is None else f"delivery_id > {after}"
        )

    def read_delivery(self, delivery_id: int) -> DataFrame:
        """Return the rows written by one delivery, with their metadata columns."""
        segments = [
            segment for segment in self._live_parts() if segment.through >= delivery_id
        ]
        if not segments:
            raise LookupError(f"{self.name} holds no delivery {delivery_id}")
        return (
            self._scan(segments[:1])
            .filter(f"delivery_id = {delivery_id}")
            .drop("delivery_id")
        )

    def matching(self, keys: DataFrame, through: int) -> DataFrame:
        """Return the rows as of delivery `through` whose `bucket_by` values appear in `keys`.

        Only the keys are shuffled. Each bucket is hash-joined to its keys without a sort or
        shuffle, and the plan is the same for any number of keys.
        """
        segments = self._live_parts(through)
        if not segments:
            return self._scan(segments)
        # Read through the catalog, which is Spark's only source of bucketing metadata.
        stored_df = self.warehouse.spark.table(self._register(segments)).filter(
            f"through <= {through}"
        )
        lookup_keys = keys.select(*self.spec.bucket_by).distinct()
        lookup_keys = lookup_keys.repartition(
            segments[-1].buckets, *lookup_keys.columns
        ).hint("shuffle_hash")
        return self._latest(
            stored_df.join(lookup_keys, lookup_keys.columns, "left_semi").drop(
                "through"
            )
        )

    def touched_by(self, delivery_id: int) -> DataFrame:
        """Like `matching`, for a stored delivery's keys, which are bucketed and need no shuffle."""
        segments = self._live_parts(delivery_id)
        log_df = self.warehouse.spark.table(self._register(segments))
        stored_df = log_df.filter(f"through <= {delivery_id}")
        if [(segment.log, segment.through) for segment in segments] != [
            (1, delivery_id)
        ]:
            delivery_df = log_df.filter(
                f"through = {delivery_id} AND delivery_id = {delivery_id}"
            )
            keys = delivery_df.select(*self.spec.bucket_by).hint("shuffle_hash")
            stored_df = stored_df.join(keys, keys.columns, "left_semi")
        return self._latest(stored_df.drop("through"))

    def last_delivery(self) -> int | None:
        """Return the ID of the latest committed delivery, if any."""
        return max((segment.through for segment in self._live_parts()), default=None)

    def publish(self) -> None:
        """Register committed deliveries in the catalog for readers that query the table by name."""
        self._publish(self._live_parts())

    def fold(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the deliveries since the last compaction into files of about `file_bytes`.

        Previously compacted segments are merged in while their files are small or they are at most
        twice the size of the data being compacted, so each row is rewritten O(log n) times. In
        append-only tables, the first `STANDING_FOLDS` of them with large files are not rewritten.
        """
        segments = self._live_parts()
        if (
            not segments
            or self._is_fold(segments[-1], segments)
            or self._is_compact(segments, file_bytes)
        ):
            return
        retained, total_bytes = list(segments), 0
        can_retain = (
            not self.replaces_rows
            and len({segment.log for segment in segments}) < STANDING_FOLDS
        )
        while retained:
            segment_bytes, file_count = files.get_folder_stats(
                self.warehouse.spark, self._folder(retained[-1])
            )
            is_first_in_log = len(retained) == 1 or retained[-2].log != retained[-1].log
            has_large_files = segment_bytes >= file_count * file_bytes / 4
            should_retain = (
                can_retain and has_large_files and self._is_fold(retained[-1], segments)
            )
            is_too_large = segment_bytes > max(2 * total_bytes, file_bytes) and (
                has_large_files or retained[-1].buckets
            )
            if total_bytes and is_first_in_log and (should_retain or is_too_large):
                break
            total_bytes += segment_bytes
            retained.pop()

        stored_df = self._scan(segments[len(retained) :])
        compacted_df = self._latest(stored_df, is_whole=not retained)
        file_count = math.ceil(total_bytes / file_bytes) or 1
        previous_log = retained[-1].log if retained else 0
        new_segment = _Segment(
            segments[-1].log + 1,
            segments[-1].through,
            previous_log,
            self._buckets(retained),
        )
        if new_segment.buckets:
            self._write(
                compacted_df, new_segment, math.ceil(stored_df.count() / file_count)
            )
        else:
            self._write(compacted_df.repartition(file_count), new_segment)
        self.publish()

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return [self._folder(segment) for segment in self._live_parts()]

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which only earlier snapshots still need."""
        live_segments = self._live_parts()
        return [
            self._folder(segment)
            for segment in self._parts("*")
            if segment not in live_segments
        ]

    def _latest(self, stored_df: DataFrame, is_whole: bool = True) -> DataFrame:
        """Return the rows of `stored_df` that have not been superseded by a later version."""
        return stored_df

    def _current(self, stored_df: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        return (self._latest(stored_df) if len(segments) > 1 else stored_df).filter(
            self.visible_if
        )

    def _view_query(self, log_table: str) -> str:
        return f"SELECT {', '.join(self.spec.columns)} FROM {log_table} WHERE {self.visible_if}"

    def _buckets(self, previous_segments: Sequence[_Segment]) -> int:
        if previous_segments:
            return previous_segments[-1].buckets
        return (
            get_shuffle_partitions(self.warehouse.spark) if self.spec.bucket_by else 0
        )

    def _is_compact(self, segments: Sequence[_Segment], file_bytes: int) -> bool:
        """Return True for a single bucketed segment (a file per bucket) with no oversized files."""
        if len(segments) > 1 or not segments[0].buckets:
            return False
        return (
            files.get_max_file_bytes(self.warehouse.spark, self._folder(segments[0]))
            <= file_bytes
        )

    @staticmethod
    def _is_fold(part: _Segment, segments: Sequence[_Segment]) -> bool:
        return part.log > 1 and part == next(
            other for other in segments if other.log == part.log
        )

    def _write(
        self, df: DataFrame, place: _Segment, rows_per_file: int = 0
    ) -> _Segment:
        segment = place._replace(attempt=uuid.uuid4().hex)
        writer = table_writer(df, self._file_spec, segment.buckets)
        if segment.buckets:
            # Bucketed writes require saveAsTable. Dropping the external table keeps its files.
            temp_table = f"{self.name}_{segment.attempt}"
            writer.saveAsTable(
                temp_table, path=self._folder(segment), maxRecordsPerFile=rows_per_file
            )
            df.sparkSession.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(self._folder(segment))
        return segment

    def _publish(self, segments: Sequence[_Segment]) -> None:
        self.warehouse.create_view(
            self.name, self.spec, self._view_query(self._register(segments))
        )

    def _register(self, segments: Sequence[_Segment]) -> str:
        """Register `segments` as partitions of the latest log's table and return its name."""
        log_id = segments[-1].log if segments else 1
        # The bucket count is unknown before the first delivery, so an empty log uses its own name.
        table = self.warehouse.name_behind(
            self.spec.name, f"log{log_id if segments else 0}"
        )
        num_buckets = segments[-1].buckets if segments else 0
        self.warehouse.create_table(
            table, self._log_spec, self._log_folder(f"{log_id:08}"), num_buckets
        )
        partitions = " ".join(
            f"PARTITION (through = {segment.through}) LOCATION {sql_text(self._folder(segment))}"
            for segment in segments
        )
        if partitions:
            self.warehouse.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}"
            )
        return table

    def _log_folder(self, log: str) -> str:
        return f"{self.warehouse.location}/{self.spec.name}/log={log}"

    def _folder(self, part: _Segment) -> str:
        attempt = f"{part.follows}_{part.buckets}_{part.attempt}"
        return f"{self._log_folder(f'{part.log:08}')}/through={part.through}/attempt={attempt}"

    def _parts(self, log: str) -> list[_Segment]:
        """List the committed segments of a log, oldest first."""
        markers = files.glob(
            self.warehouse.spark, f"{self._log_folder(log)}/*/*/{SUCCESS_MARKER}"
        )
        path_fields = (_PART_PATH.search(marker).groups() for marker in markers)
        return sorted(
            _Segment(*map(int, numbers), attempt) for *numbers, attempt in path_fields
        )

    def _live_parts(self, through: int | None = None) -> list[_Segment]:
        """List the segments that make up the table as of delivery `through`, oldest first."""
        for folder in files.glob_descending(
            self.warehouse.spark, self._log_folder("*")
        ):
            committed = self._parts(folder.rpartition("=")[2])
            if segments := [
                segment
                for segment in committed
                if through is None or segment.through <= through
            ]:
                while segments[0].follows:
                    segments.insert(0, self._parts(f"{segments[0].follows:08}")[0])
                return segments
        return []

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        spark = self.warehouse.spark
        columns = self._file_spec.columns
        if not segments:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return spark.read.schema(self._file_spec.schema).parquet(
            *map(self._folder, segments)
        )


class UpsertTable(DeliveryTable):
    """A keyed, merge-on-read table whose rows can be updated or deleted by later deliveries.

    Parquet cannot be updated in place, and one late event per day would force a rewrite of every
    partition. Each delivery therefore stores only changed rows, and readers take the latest row per
    key. Filters and semi joins on key columns are pushed down to the scan, before deduplication.
    """

    bookkeeping_columns = {"is_deleted": "boolean"}
    visible_if = "NOT is_deleted"
    replaces_rows = True

    def upsert(self, df: DataFrame, delivery_id: int, delete_if: str = "false") -> None:
        """Insert the rows of `df`, replacing stored rows with the same key.

        A row that satisfies the SQL condition `delete_if` deletes its key instead.
        """
        self.append(df.withColumn("is_deleted", expr(delete_if)), delivery_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, delivery_id: int) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences."""
        self.apply(
            diff(old_df, new_df.select(*self.spec.columns), self.spec.key), delivery_id
        )

    def apply(self, changes: DataFrame, delivery_id: int) -> None:
        """Apply a change feed with a `change_type` column and at most one change per key."""
        updates = changes.filter(col("change_type") != UPDATE_PREIMAGE)
        self.append(
            updates.withColumn("is_deleted", col("change_type") == DELETE), delivery_id
        )

    def _latest(self, stored_df: DataFrame, is_whole: bool = True) -> DataFrame:
        """Return the latest row per key, keeping tombstones while they may mask older rows."""
        latest_df = first_per_group(stored_df, self.spec.key, [desc("delivery_id")])
        return latest_df.filter(self.visible_if) if is_whole else latest_df

    def _view_query(self, log_table: str) -> str:
        return f"""
            SELECT {", ".join(self.spec.columns)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.spec.key)} ORDER BY delivery_id DESC) AS age
                FROM {log_table})
            WHERE age = 1 AND {self.visible_if}"""
