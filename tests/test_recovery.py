"""Recovery tests that crash and restart every streaming query after each of its writes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from clickmill.queries import streams
from clickmill.queries.inputs import LAYERS_SQL
from clickmill.sources.deliveries import DeliveryTable
from clickmill.streaming import closed_sessions, ingest, micro_batches
from tests.cross_check import QUERIES, SQL, assert_matches_sql, running

STREAMING_QUERIES = {
    name: query
    for name, query in QUERIES.items()
    if query.__module__ == streams.__name__
}


@pytest.fixture(scope="module")
def outcomes(spark, awkward_data):
    original_write = DeliveryTable._write
    run_stream = micro_batches.for_each_micro_batch
    crashes = []

    def write_and_crash(table, *args):
        original_write(table, *args)
        crashes.append(table.name)
        raise OSError("machine lost")

    def run_with_retries(*args):
        for _ in range(5):
            try:
                return run_stream(*args)
            except StreamingQueryException as exc:
                assert "machine lost" in str(exc)
        pytest.fail("A restart repeats writes that were complete")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DeliveryTable, "_write", write_and_crash)
        for module in (micro_batches, ingest, closed_sessions):
            patch.setattr(module, "for_each_micro_batch", run_with_retries)
        with running(spark, STREAMING_QUERIES, awkward_data) as futures:
            yield futures
    assert len(crashes) >= 3 * len(STREAMING_QUERIES)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_are_unchanged_after_crash_recovery(outcomes, awkward_data, name):
    rows = outcomes[name].result().rows
    if name == "stream_silver_dedup":
        row_hash_sql = f"{LAYERS_SQL} SELECT row_hash FROM silver"
        assert_matches_sql(rows.select(["row_hash"]), row_hash_sql, awkward_data)
    else:
        assert_matches_sql(rows, SQL[name], awkward_data)
