"""Column expressions for silver events."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

# Event types sent by the shop. Any other value is invalid.
ACTIONS = ("click", "pageview", "scroll", "add_to_cart", "purchase", "search")

HASHED_FIELDS = ("event_timestamp", "event_id", "user_id", "event_type", "uri")

DEDUP_KEY = ("copy_second", "copy_digest")

# Hash input that identifies an event, with its timestamp as yyyy-MM-dd HH:mm:ss in UTC.
_HASH_INPUT_TEMPLATE = "concat_ws('|', event_id, user_id, {time}, event_type, uri)"
_TIMESTAMP_STRING_SQL = (
    "string(timestampadd(SECOND, unix_seconds(event_timestamp), TIMESTAMP_NTZ '1970'))"
)

# The timestamp's position in the hash input can only be ambiguous if a text field contains a
# space. Otherwise, a single space is a safe placeholder for the timestamp.
_TEXT_FIELDS_SQL = "concat_ws('', event_id, user_id, event_type, uri)"
_HAS_SPACE_SQL = f"contains({_TEXT_FIELDS_SQL}, ' ')"
_DEDUP_TEXT_SQL = _HASH_INPUT_TEMPLATE.format(
    time=f"if({_HAS_SPACE_SQL}, {_TIMESTAMP_STRING_SQL}, ' ')"
)
_DEDUP_SECONDS_SQL = f"if({_HAS_SPACE_SQL}, 0, unix_seconds(event_timestamp))"


def is_action(action: str) -> Column:
    """Check whether the event type equals `action`, which must be one of `ACTIONS`."""
    if action not in ACTIONS:
        raise ValueError(f"Unknown action {action!r}")
    return expr(f"event_type = '{action}'")


def action_bit() -> Column:
    """Map each valid action to a bit, so `bit_or` can aggregate distinct actions into a bitmask."""
    cases = (
        f"WHEN '{action}' THEN {1 << position}"
        for position, action in enumerate(ACTIONS)
    )
    return expr(f"CASE event_type {' '.join(cases)} END")


def row_hash() -> Column:
    """Hash an event's identifying fields. Duplicates match regardless of file or platform."""
    return expr(f"sha2({_HASH_INPUT_TEMPLATE.format(time=_TIMESTAMP_STRING_SQL)}, 256)")


def dedup_key() -> dict[str, Column]:
    """Return the `DEDUP_KEY` columns, which group exactly like `row_hash` but shuffle fewer bytes.

    The key is the event time plus a binary hash of the other fields. Events arrive roughly in time
    order, so sorting by it is cheap and keeps a visit's rows together, which improves compression.
    """
    digest = f"unhex(sha2({_DEDUP_TEXT_SQL}, 256))"
    return dict(zip(DEDUP_KEY, (expr(_DEDUP_SECONDS_SQL), expr(digest))))


def unhashed_dedup_key() -> dict[str, Column]:
    """Return `dedup_key` with its text unhashed, for use with `parse_dedup_key_fields`."""
    return {"copy_second": expr(_DEDUP_SECONDS_SQL), "copy_text": expr(_DEDUP_TEXT_SQL)}


def parse_dedup_key_fields() -> dict[str, Column]:
    """Parse the text fields of an `unhashed_dedup_key`. Assumes none is null or contains `|`."""
    delimiter_counts = {
        "event_id": (1, 1),
        "user_id": (2, -1),
        "event_type": (-2, 1),
        "uri": (-1, 1),
    }
    return {
        name: substring_index(
            substring_index("copy_text", "|", first_count), "|", second_count
        )
        for name, (first_count, second_count) in delimiter_counts.items()
    }


def dedup_fingerprint() -> Column:
    """Return a cheap 64-bit hash shared by an event's duplicates. Rare collisions are possible."""
    return expr(f"xxhash64({_DEDUP_SECONDS_SQL}, {_DEDUP_TEXT_SQL})")


def fields_fingerprint() -> Column:
    """Return a hash to distinguish duplicates whose hashed fields differ; 0 if no field has `|`."""
    hash_sql = "xxhash64(isnull(event_id), event_id, user_id, event_timestamp, event_type, uri)"
    return when(has_separator(), expr(hash_sql)).otherwise(0)


def has_separator() -> Column:
    """Check whether a hashed field contains `|`, which can give different values the same hash."""
    return expr(f"contains({_TEXT_FIELDS_SQL}, '|')")


def strip_query_and_fragment(uri: str) -> Column:
    """Remove the query string and fragment from a URI. Accepts malformed URIs."""
    return substring_index(substring_index(uri, "?", 1), "#", 1)


def extract_host(uri: str) -> Column:
    """Extract the URI authority (between `//` and the path), or an empty string if absent."""
    return regexp_extract(uri, "^[^/?#]*//([^/?#]*)", 1)


def extract_query_parameter(uri: str, name: str) -> Column:
    """Extract a query parameter's first value without URL decoding; null if absent or empty."""
    pattern = rf"^[^?#]*\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)"
    return nullif(regexp_extract(uri, pattern, 1), lit(""))
