"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. All but the last preserve the input columns,
and every result is materialized to shared storage to avoid recomputation. Rows with the same
`doc_id` and `text` count as one document, null IDs sort last, and empty input gives empty output.
Texts are never truncated, and extra columns of any name are passed through until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.frames import store, row_struct
from clickmill.llm.jaccard_join import drop_near_duplicates
from clickmill.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from clickmill.llm.line_dedup import dedup_lines
from clickmill.llm.queries import load, packed_segments


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, predict `lang`, and keep confidently classified documents.

    Drops texts that are null, have no letters or are ambiguous. Unlabelled documents may be kept.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and recompute `n_chars`.

    Documents left blank are dropped. Those that were already null or blank are passed through.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", row_struct(docs, "text")))
    was_emptied = (col("n_removed") > 0) & ~col("text").rlike(r"\S")
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.filter(~was_emptied).select(*columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group (five-word shingle Jaccard similarity >= 0.8).

    Duplicate rows are kept once. Null and blank texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item.

    Null and blank texts never match and are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token IDs and position in a packed sequence.

    A null or empty text is encoded as just the end-of-document token.
    """
    return packed_segments(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`, which must also hold `benchmark`."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = store(stage_fn(spark, docs, sf_dir))
    return docs
