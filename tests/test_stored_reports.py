"""Tests that each report on the daily job's stored tables matches the query of the same name."""

from __future__ import annotations

import pytest

from clickmill.jobs.daily import DailyJob, JobSettings
from clickmill.jobs.reports import REPORTS, run_report
from clickmill.queries import inputs
from clickmill.streaming.ingest import deliver_bronze, start_raw
from tests.cross_check import SQL, assert_matches_sql, running


@pytest.fixture(scope="module")
def outcomes(spark, awkward_data, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("tables"))
    job = DailyJob(spark, JobSettings("unused", inputs.scratch_namespace(), location))
    start_raw(job.warehouse, inputs.raw_stream(spark, awkward_data)).awaitTermination()
    deliver_bronze(job.warehouse, job.raw.read_stream(), inputs.LOAD_CLOCK)
    job.refresh()

    def make_query(name):
        return lambda spark, data_dir: run_report(job, name)

    with running(
        spark, {name: make_query(name) for name in REPORTS}, awkward_data
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_stored_tables(outcomes, awkward_data, name):
    rows = outcomes[name].result().rows
    assert rows.num_rows > 0
    if name in SQL:
        assert_matches_sql(rows, SQL[name], awkward_data)
