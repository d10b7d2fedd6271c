"""Shared Spark helpers for the corpus operators: document keys, materialization and data skew."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from clickmill.session import (
    make_scratch_folder,
    get_shared_folder,
    get_shuffle_partitions,
)
from clickmill.sources import files

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROWS_PER_SLICE = 256

# Limits the broadcast size. Any other key accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000

# Maximum size of a broadcast Bloom filter, in 64-bit words.
MAX_BLOOM_WORDS = 1 << 21


def text_hash() -> Column:
    """Hash `text` to distinguish documents that share a `doc_id`."""
    return xxhash64("text").alias("text_hash")


def document_key(text_digest: Column | None = None) -> Column:
    """Build the composite join key `doc` from id and text hash. It sorts by id, nulls last."""
    digest = text_hash() if text_digest is None else text_digest.alias("text_hash")
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest
    ).alias("doc")


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the corpus operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_struct(rows: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a `row` struct to avoid column name collisions."""
    escaped = (
        name.replace("`", "``") for name in rows.columns if name.lower() not in excluded
    )
    return struct(*(f"`{name}`" for name in escaped)).alias("row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` via a lambda, so `value` is evaluated once despite Spark inlining."""
    return transform(array(value), func)[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared storage for the application's lifetime and read them back."""
    return _write(rows, f"{make_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` for large intermediate tables, which are deleted on exit."""
    table_ids = itertools.count()
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: _write(rows, f"{folder}/{next(table_ids)}")


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to Parquet and read them back.

    Upstream shuffle files are never read again, so Spark can delete them immediately. Cleanup is
    enabled only during the write, and only if the session does not already set the option.
    """
    spark = rows.sparkSession
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(rows.schema).parquet(folder)


def build_bloom_words(
    keys: DataFrame, key_hash: Column, num_words: int = MAX_BLOOM_WORDS
) -> DataFrame:
    """Return the nonzero words of a single-hash Bloom filter as `word_index` and `bits`."""
    word_index, bit_mask = _bloom_position(key_hash, num_words)
    return keys.groupBy(word_index.alias("word_index")).agg(
        bit_or(bit_mask).alias("bits")
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key` may be in `keys`, to reduce the shuffle in a later join.

    There are no false negatives. The Bloom filter's size is capped, so false positives increase
    beyond about ten million keys.
    """
    key_hash = xxhash64(key)
    word_index, bit_mask = _bloom_position(key_hash, MAX_BLOOM_WORDS)
    in_bloom = (word_index == col("word_index")) & (
        bit_mask.bitwiseAND(col("bits")) != 0
    )
    return rows.join(broadcast(build_bloom_words(keys, key_hash)), in_bloom, "semi")


def _bloom_position(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(num_words - 1), bit_mask


def num_slices(
    spark: SparkSession, size: Column, rows_per_slice: int = ROWS_PER_SLICE
) -> Column:
    """Return a group's slice count, capped because more than a few per task would not help."""
    uncapped = greatest(ceil(size / rows_per_slice), lit(1))
    return least(uncapped, lit(4 * get_shuffle_partitions(spark)))


def with_slice_counts(
    rows: DataFrame, key_counts: DataFrame, key: str, slices: Column
) -> DataFrame:
    """Add `slices`, an expression over the `key` and `size` columns of `key_counts`.

    The `MAX_HOT_KEYS` largest keys are broadcast to avoid a shuffle. All other keys get one slice.
    """
    hot_keys = (
        key_counts.filter(slices > 1).orderBy(desc("size"), key).limit(MAX_HOT_KEYS)
    )
    joined = rows.join(
        broadcast(hot_keys.select(key, slices.alias("slices"))), key, "left"
    )
    return joined.withColumn("slices", coalesce("slices", lit(1)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join on `key`, spreading each hot key's `rows` across tasks by hashing `salt_col`.

    `key_counts` gives the row count per key in a `size` column and defaults to `lookup`. It is
    ignored if `rows` already has `slices`, in which case `lookup` must have the same value per key.
    """
    if "slices" not in rows.columns:
        key_counts = lookup if key_counts is None else key_counts
        slices = num_slices(rows.sparkSession, col("size"))
        rows, lookup = (
            with_slice_counts(side, key_counts, key, slices) for side in (rows, lookup)
        )
    salted = rows.withColumn("slices", pmod(xxhash64(salt_col), col("slices")))
    replicated = lookup.withColumn(
        "slices", explode(sequence(lit(0), col("slices") - 1))
    )
    return salted.join(replicated, [key, "slices"]).drop("slices")
