"""Populate a development environment with a small, masked, consistent sample of production data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from clickmill.security.policies import MASK_USER_ID
from clickmill.sources.warehouse import SnapshotTable, Warehouse
from clickmill.tables import USER_SESSIONS

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 2024


def is_sampled(fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    """Return a predicate that selects all rows for the given fraction of users.

    Sampling is based on a hash of the user ID, so it needs no shuffle and selects the same users
    in every table and on every run.
    """
    return xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5 < fraction


def write_dev_sample(
    dev_warehouse: Warehouse,
    sessions: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write the sampled users' sessions to the development warehouse, masking user IDs first."""
    sampled_df = sessions.filter(is_sampled(fraction, seed))
    masked_df = sampled_df.withColumn("user_id", MASK_USER_ID.apply("user_id"))
    return SnapshotTable(dev_warehouse, USER_SESSIONS).replace(masked_df)
