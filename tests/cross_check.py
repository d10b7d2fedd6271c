"""Compare Spark query results with reference SQL run by DuckDB on the same data."""

from __future__ import annotations

import inspect
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from clickmill.queries import inputs
from clickmill.queries.catalog import Query, named_queries
from clickmill.sources.datasets import SCHEMAS
from clickmill.streaming.micro_batches import for_each_micro_batch
from tests.frames import assert_same_rows, strip_time_zones

QUERIES = named_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

MAX_CONCURRENT_QUERIES = 8


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@contextmanager
def running(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> Iterator[dict[str, Future[QueryResult]]]:
    """Run the queries concurrently, since one query on small data underutilizes the machine."""

    def run_query(query: Query) -> QueryResult:
        result = query(spark, data_dir)
        return QueryResult(
            result.toArrow(), result._jdf.queryExecution().executedPlan().toString()
        )

    # Warm up foreachBatch first, because its lazy initialization in PySpark is not thread-safe.
    warehouse = inputs.scratch_warehouse(spark)
    stream = inputs.raw_stream(spark, data_dir)
    for_each_micro_batch(
        warehouse, "first_use", stream, lambda batch_df, batch_id: None
    )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the output of `sql`."""
    actual = strip_time_zones(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(to_comparable_rows(actual), to_comparable_rows(expected))


def to_comparable_rows(table: pa.Table) -> list[tuple]:
    """Return row tuples, with temporal values as strings to avoid Python's year 9999 limit."""
    columns = (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in strip_time_zones(table).columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))
