"""Discover the named queries for the CLI and for tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmill.queries import (
    analytics,
    audits,
    dashboard,
    estimates,
    ingest,
    privacy,
    refresh,
    security,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    refresh,
    streams,
    dashboard,
    security,
    privacy,
    audits,
    analytics,
    estimates,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
