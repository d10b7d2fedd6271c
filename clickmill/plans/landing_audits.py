"""Landing zone audits: next and missing batch numbers, backlog, and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    from_json,
    lit,
    lower,
    map_keys,
    posexplode_outer,
    regexp_extract,
    reverse,
    schema_of_variant,
    size,
    try_element_at,
    when,
)

from clickmill.functions.batches import (
    parse_batch_number,
    is_batch_folder,
    parent_folder,
)
from clickmill.operators.ordering import missing_ranges
from clickmill.sources.json_records import (
    STRICT_JSON,
    has_content,
    is_single_json_object,
)
from clickmill.tables import EVENT_FIELDS

DECLARED_JSON_TYPES = {
    name: "integer" if data_type in ("int", "bigint") else "string"
    for name, data_type in EVENT_FIELDS.items()
}


def next_batch_numbers(entries: DataFrame) -> DataFrame:
    """The next free batch number of each landing root. Gaps are never filled."""
    numbered = entries.withColumn("number", parse_batch_number(col("entry_name")))
    return numbered.groupBy("landing_root").agg(
        count("number").alias("numbered_entries"),
        count_if(col("number").isNull()).alias("skipped_entries"),
        coalesce(F.max("number") + 1, lit(0)).alias("next_index"),
    )


def batch_gaps(entries: DataFrame) -> DataFrame:
    """Find missing batch number ranges per landing root, which likely indicate lost deliveries."""
    batch_numbers = entries.select(
        "landing_root", parse_batch_number(col("entry_name")).alias("number")
    )
    gaps = missing_ranges(batch_numbers.dropna(), ["landing_root"], "number")
    return gaps.withColumn("missing_batches", col("gap_end") - col("gap_start") + 1)


def backlog(entries: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare one root's listing with raw and mark batch folders `loaded`, `waiting` or `gone`."""
    listed = entries.filter(is_batch_folder(col("entry_name"))).select(
        col("entry_path").alias("batch_folder"),
        "modified_at",
        lit(True).alias("is_listed"),
    )
    loaded = (
        raw.groupBy("source_filename")
        .count()
        .groupBy(parent_folder(col("source_filename")).alias("batch_folder"))
        .agg(F.sum("count").alias("raw_rows"), count("*").alias("file_count"))
    )
    status = (
        when(col("is_listed").isNull(), "gone")
        .when(col("raw_rows").isNull(), "waiting")
        .otherwise("loaded")
    )
    return (
        listed.join(loaded, "batch_folder", "full")
        .select(
            "batch_folder",
            status.alias("status"),
            "raw_rows",
            "file_count",
            "modified_at",
        )
        .fillna(0)
    )


def batch_stats(records: DataFrame) -> DataFrame:
    """Return the batch number, row count and event time range for each `batch_name`."""
    stats = records.groupBy("batch_name").agg(
        count("*").alias("row_count"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
    )
    batch_number = regexp_extract("batch_name", "-?[0-9]+", 0).try_cast("bigint")
    return stats.select(batch_number.alias("batch_number"), "*")


def schema_audit(lines: DataFrame) -> DataFrame:
    """Check each top-level field and JSON type in the input lines against the declared schema.

    Lines that are not JSON objects are grouped into one row with the verdict `broken_line`.
    """
    declared_types = create_map(
        *(lit(part) for pair in DECLARED_JSON_TYPES.items() for part in pair)
    )
    expected_type = try_element_at(declared_types, "field_name")
    actual_type = col("json_type")
    verdict = (
        when(actual_type == "invalid", "broken_line")
        .when(expected_type.isNull(), "unknown_field")
        .when((actual_type == expected_type) | (actual_type == "null"), "ok")
        .otherwise("wrong_type")
    )
    return (
        _explode_json_fields(lines.filter(has_content(col("line_text"))))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
        )
        .select(
            "field_name",
            "json_type",
            verdict.alias("verdict"),
            "line_count",
            "file_count",
        )
    )


def _explode_json_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field. A non-object line yields one row with a null name."""
    line, fields = col("line_text"), col("fields")
    json_object = when(is_single_json_object(line), line)
    # For duplicate keys, keep the last value to match the loader.
    is_last_occurrence = array_position("names", col("field_name")) == size(
        "names"
    ) - col("place")
    json_type = when(col("names").isNull(), "invalid").otherwise(_json_type())
    return (
        lines.withColumn(
            "fields", from_json(json_object, "map<string,variant>", STRICT_JSON)
        )
        .withColumn("names", reverse(map_keys(fields)))
        .select("*", posexplode_outer(fields).alias("place", "field_name", "value"))
        .filter(col("names").isNull() | is_last_occurrence)
        .withColumn("kind", schema_of_variant("value"))
        .select("file_path", "field_name", json_type.alias("json_type"))
    )


def _json_type() -> Column:
    variant_type = col("kind")
    # `1.0` and very large integers parse to the same type, so use the raw text to tell them apart.
    raw_value = try_element_at(
        from_json("line_text", "map<string,string>"), "field_name"
    )
    return (
        when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(raw_value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("float")
    )
