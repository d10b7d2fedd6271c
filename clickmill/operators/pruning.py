"""Prefilter a large table when only rows with duplicate keys need processing.

The filter may produce false positives, which cost time but do not affect results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, xxhash64

from clickmill.session import stage


def flag_candidate_duplicates(df: DataFrame, key: Column) -> DataFrame:
    """Add `may_repeat`, which is true for every duplicate `key` and for any hash collisions.

    Keys are counted as 64-bit hashes. Duplicate hashes are materialised so that Spark knows their
    size: it broadcasts them if small enough, and can otherwise split skewed join partitions.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    hash_flags = hashed.groupBy("_hash").agg((count("*") > 1).alias("may_repeat"))
    flagged = hashed.join(stage(hash_flags.filter("may_repeat")), "_hash", "left")
    return flagged.drop("_hash").fillna({"may_repeat": False})
