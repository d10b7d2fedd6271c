"""Test helpers for writing landing files and running the daily job on them."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from clickmill.jobs.daily import DailyJob
from clickmill.queries.inputs import scratch_namespace


def write_landing_batch(settings, batch_name, rows):
    part_file = Path(
        settings.landing_path, f"events_batch_{batch_name}.json", "part.json"
    )
    part_file.parent.mkdir()
    part_file.write_text("".join(json.dumps(row._asdict()) + "\n" for row in rows))
    return part_file


def run(spark, settings, day=0):
    """Run the daily job in an empty catalog namespace to simulate a new Spark application."""
    clock = settings.clock + timedelta(days=day)
    job = DailyJob(spark, replace(settings, namespace=scratch_namespace(), clock=clock))
    job.run()
    return job
