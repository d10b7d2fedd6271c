"""Row-level differences between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.session import stage

INSERT = "insert"
DELETE = "delete"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"

# Maximum number of hash buckets compared by checksum, which also bounds the broadcast size.
MAX_GROUPS = 1 << 20

# Maximum size of the broadcast Bloom filter of keys, in 64-bit words.
BLOOM_WORDS = 1 << 20


def is_insert_or_postimage() -> Column:
    """Return true for change records from the new snapshot and false for those from the old."""
    return col("change_type").isin(INSERT, UPDATE_POSTIMAGE)


def as_inserts(df: DataFrame) -> DataFrame:
    """Return every row of `df` as an insert change record."""
    return df.select(lit(INSERT).alias("change_type"), "*")


def as_deletes(df: DataFrame) -> DataFrame:
    """Return every row of `df` as a delete change record."""
    return df.select(lit(DELETE).alias("change_type"), "*")


def drop_unchanged_groups(old: DataFrame, new: DataFrame, by: str) -> list[DataFrame]:
    """Drop the unchanged hash buckets of `by` from both snapshots without shuffling their rows.

    Rows must be distinct on each side, so that shared rows cancel out of a bucket's 128-bit XOR
    checksum.
    """
    old, bucket = old.select(*new.columns), pmod(xxhash64(by), lit(MAX_GROUPS))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (*new.columns, *map(isnull, new.columns))
    high_bits, low_bits = (
        bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in range(2)
    )
    changed_buckets = stage(
        old.union(new)
        .groupBy(bucket.alias("_group"))
        .agg((high_bits.bitwiseOR(low_bits) != 0).alias("differs"))
        .filter("differs")
        .select("_group")
    )
    is_changed = bucket == col("_group")
    return [
        df.join(broadcast(changed_buckets), is_changed, "left_semi")
        for df in (old, new)
    ]


def split_by_shared_keys(
    old: DataFrame, new: DataFrame, key: str
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split both snapshots into rows whose `key` may be shared and rows where it definitely is not.

    Only key hashes are shuffled. False positives increase as shared keys fill the Bloom filter.
    """
    key_hash = xxhash64(key)

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(value, 6), lit(BLOOM_WORDS)), mask

    hashes = old.select(key_hash.alias("hash")).union(new.select(key_hash))
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    word, mask = get_word_and_mask(col("hash"))
    bloom_filter = stage(
        duplicate_hashes.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = get_word_and_mask(key_hash)
    is_bit_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    maybe_shared, unmatched = (
        [df.join(broadcast(bloom_filter), is_bit_set, how) for df in (old, new)]
        for how in ("left_semi", "left_anti")
    )
    return maybe_shared, unmatched


def count_retained_rows(old: DataFrame, new: DataFrame, by: str) -> DataFrame:
    """Return a single row with the counts `rows_before`, `rows_after` and `rows_kept`.

    Duplicates are allowed and comparisons are null-safe. Row counts suffice for a hash bucket of
    `by` that appears in only one snapshot or has the same 128-bit checksum in both. Only rows in
    the remaining buckets are shuffled and compared individually.
    """
    row, is_old = col("row"), col("is_old")
    bucket = pmod(xxhash64(row[by]), lit(MAX_GROUPS))
    row_struct = struct(*old.columns).alias("row")
    combined = old.select(row_struct, lit(True).alias("is_old")).union(
        new.select(row_struct, lit(False))
    )
    counts = (count_if(is_old).alias("was"), count_if(~is_old).alias("now"))

    null_flags = [row[name].isNull() for name in old.columns]
    hashes = {f"hash{seed}": xxhash64(lit(seed), row, *null_flags) for seed in range(2)}
    # Duplicates would cancel out under XOR, so sum the hashes, in 32-bit halves to avoid overflow.
    halves = (
        shiftright(name, n).bitwiseAND(2**32 - 1) for name in hashes for n in (0, 32)
    )
    checksum_differs = greatest(
        *(F.sum(when(is_old, half).otherwise(-half)) != 0 for half in halves)
    )
    needs_comparison = (checksum_differs & bool_or(is_old) & bool_or(~is_old)).alias(
        "is_open"
    )
    buckets = stage(
        combined.withColumns(hashes)
        .groupBy(bucket.alias("group"))
        .agg(*counts, needs_comparison)
    )

    changed_buckets = broadcast(buckets.filter("is_open").select("group"))
    row_counts = (
        combined.join(changed_buckets, bucket == col("group"), "semi")
        .groupBy(row)
        .agg(*counts)
    )
    bucket_counts = buckets.filter("NOT is_open").select("was", "now")
    return bucket_counts.union(row_counts.select("was", "now")).agg(
        zeroifnull(F.sum("was")).alias("rows_before"),
        zeroifnull(F.sum("now")).alias("rows_after"),
        zeroifnull(F.sum(least("was", "now"))).alias("rows_kept"),
    )


def diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed rows with their `change_type`. Updates emit a preimage and a postimage.

    `key` must be unique on each side. Comparisons are null-safe for both key and non-key columns.
    """
    row = struct(*new.columns)
    before, after = col("before"), col("after")
    joined = old.select(row.alias("before")).join(
        new.select(row.alias("after")),
        [before[name].eqNullSafe(after[name]) for name in key],
        "full",
    )

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("image"))

    changes = (
        when(before.isNull(), array(build_change(INSERT, after)))
        .when(after.isNull(), array(build_change(DELETE, before)))
        .when(
            before != after,
            array(
                build_change(UPDATE_PREIMAGE, before),
                build_change(UPDATE_POSTIMAGE, after),
            ),
        )
    )
    return joined.select(inline(changes)).select("change_type", "image.*")
