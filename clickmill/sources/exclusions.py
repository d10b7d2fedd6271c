"""Persisted exclusion lists for filtering out rows by value, such as user ID or file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from clickmill.operators.joins import broadcast_if_small
from clickmill.sources import files
from clickmill.sources.warehouse import TableSpec, is_complete, table_writer

EXCLUDED_HASHES = TableSpec(
    name="excluded",
    columns={"value_hash": "binary"},
    comment="The SHA-256 of each excluded value",
    quality="raw",
)


@dataclass(frozen=True)
class ExclusionList:
    """Hashed values to exclude from a string `column`. Matching is exact, and null never matches.

    A list is written once, and is treated as empty until then.
    """

    spark: SparkSession
    folder: str
    column: str

    def store(self, df: DataFrame, previous: ExclusionList) -> None:
        """Write the distinct hashes of the values in `df`, merged with the `previous` list."""
        hashes = df.select(self._hash()).dropna()
        if is_complete(self.spark, previous.folder):
            hashes = hashes.union(previous._read())
        table_writer(hashes.distinct(), EXCLUDED_HASHES).save(self.folder)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Filter out rows with an excluded value from a batch or streaming DataFrame.

        A small list is broadcast. For a large one, AQE splits the partitions skewed by hot keys.
        """
        if not is_complete(self.spark, self.folder):
            return df
        size_bytes, _ = files.get_folder_stats(self.spark, self.folder)
        excluded_hashes = broadcast_if_small(self._read(), size_bytes)
        return df.join(
            excluded_hashes, self._hash() == excluded_hashes["value_hash"], "left_anti"
        )

    def _hash(self) -> Column:
        return unhex(sha2(self.column, 256)).alias("value_hash")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(EXCLUDED_HASHES.schema).parquet(self.folder)
