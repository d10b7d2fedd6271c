"""Column expressions for landing batch names (`events_batch_NNNN.json`) and their paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

BATCH_PREFIX = "events_batch_"
BATCH_SUFFIX = ".json"


def batch_name(batch_number: Column) -> Column:
    """The name of a batch. Records without a number share the batch `events_batch_null.json`."""
    digits = when(batch_number.isNull(), "null").otherwise(
        format_string("%04d", batch_number)
    )
    return concat(lit(BATCH_PREFIX), digits, lit(BATCH_SUFFIX))


def parse_batch_number(entry_name: Column) -> Column:
    """Parse the batch number from a file or directory name, or return null.

    Parsing is deliberately lenient: `old_events_batch_7` and `events_batch_0007.json/` both reserve
    number 7, because reusing a number would overwrite data. The 18-digit limit fits a bigint.
    """
    last_token = regexp_replace(substring_index(entry_name, "_", -1), r"/\z", "")
    digits = replace(last_token, lit(BATCH_SUFFIX))
    has_batch_number = entry_name.contains(BATCH_PREFIX) & digits.rlike(
        r"\A[0-9]{1,18}\z"
    )
    return when(has_batch_number, digits.try_cast("bigint"))


def is_batch_folder(entry_name: Column) -> Column:
    """Check for an exact batch directory name, which excludes backups and copies."""
    return entry_name.rlike(rf"\A{BATCH_PREFIX}[0-9]+\{BATCH_SUFFIX}/\z")


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return a path up to and including its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(file_name(path)))
