"""Parse JSON text into events. The loader and the schema audit share the same two line checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    try_to_timestamp,
    when,
    xxhash64,
    zip_with,
)

from clickmill.sources.warehouse import to_ddl_schema
from clickmill.tables import EVENT_FIELDS

# Spark accepts both by default, although they are not valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The ISO 8601 extended and basic formats.
ISO_8601 = (
    "yyyy-MM-dd['T'HH[:mm[:ss[.SSSSSSSSS]]][XXX][XX][X]]",
    "yyyyMMdd'T'HH[mm[ss[.SSSSSSSSS]]][XXX][XX][X]",
)

# Read the timestamp as a string, as the JSON parser would accept any number or loose date format.
_RECORD_SCHEMA = to_ddl_schema({**EVENT_FIELDS, "generation_time": "string"})

# Fast path: almost all lines are flat objects without escapes, and almost all timestamps share one
# format. Regexes validate those, and only the rest fall back to the much slower general parsing.
# Java matches enumerated characters with a lookup table, which is faster than testing ranges.
_UNESCAPED = "".join(
    f"\\x{code:02X}" for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
_PLAIN_TEXT = f'"[{_UNESCAPED}]{{0,9999}}+"'
_PLAIN_FIELD = rf"{_PLAIN_TEXT}: ?(?:{_PLAIN_TEXT}|-?(?:0|[1-9]\d{{0,18}}+)|null)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_FIELD}(?:, ?{_PLAIN_FIELD}){{0,31}}+\}}\z"
_PLAIN_TIME = r"\A2\d{3}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z\z"


def has_content(text: Column) -> Column:
    """Return True if `text` contains a non-whitespace character."""
    return text.rlike(r"\S")


def is_single_json_object(line: Column) -> Column:
    """Return True if `line` is exactly one valid JSON object with no trailing content.

    The parser stops after the first value, so the line is wrapped in an array, followed by a
    sentinel derived from its hash. It is valid only if the sentinel is the second and last element.
    """
    sentinel = xxhash64(line)
    wrapped = concat(lit("["), line, lit(',{"end_of_line":'), sentinel, lit("}]"))
    parsed = from_json(wrapped, "array<struct<end_of_line: string>>", STRICT_JSON)
    tail = F.slice(parsed, 2, 2)
    expected_tail = array(struct(sentinel.cast("string").alias("end_of_line")))
    return line.rlike(_PLAIN_OBJECT) | (
        line.rlike(r"\A\s*\{") & tail.eqNullSafe(expected_tail)
    )


def parse_line(line: Column) -> Column:
    """Parse a line into the declared fields, or null if it fails `is_single_json_object`."""
    return _parse_record(when(is_single_json_object(line), line))


def parse_document(body: Column) -> Column:
    """Parse one record per array element, or just the first value of a non-array document.

    Elements are parsed individually, so a non-object element only invalidates its own record.
    """
    elements = from_json(body, "array<string>", STRICT_JSON)
    # Parsing unquotes string elements, so a string containing JSON could be mistaken for an object.
    # To tell them apart, parse a masked copy in which no string starts with a brace.
    masked_body = regexp_replace(body, r'"(?=(?:\s|\\[nrt])*+(?:\{|\\u00))', '"_')
    masked_elements = from_json(masked_body, "array<string>", STRICT_JSON)
    objects = zip_with(
        elements,
        masked_elements,
        lambda text, masked: when(masked.startswith("{"), text),
    )
    return transform(coalesce(objects, array(body)), _parse_record)


def event_fields(record: Column) -> list[Column]:
    """Return the event columns of a parsed record. Non-ISO 8601 timestamps become null."""
    raw_time = record["generation_time"]
    normalized_time = replace(raw_time, lit(","), lit("."))
    fallback_time = coalesce(
        *(try_to_timestamp(normalized_time, lit(pattern)) for pattern in ISO_8601)
    )
    timestamp = when(
        raw_time.rlike(_PLAIN_TIME), raw_time.try_cast("timestamp")
    ).otherwise(fallback_time)
    fields = {name: record[name] for name in EVENT_FIELDS} | {
        "generation_time": timestamp
    }
    return [value.alias(name) for name, value in fields.items()]


def _parse_record(text: Column) -> Column:
    return from_json(text, _RECORD_SCHEMA, STRICT_JSON)
