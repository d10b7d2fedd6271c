"""Queries that run each corpus operator on a full table with its standard settings."""

from __future__ import annotations

import zlib
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substr,
)

from clickmill.llm import packing
from clickmill.llm.decontamination import find_overlaps
from clickmill.llm.html_extraction import extract_main_text
from clickmill.llm.jaccard_join import find_similar_groups
from clickmill.llm.language_id import identify_languages, train_language_model
from clickmill.llm.search import build_index, search
from clickmill.llm.sharding import ShardTree, assign_shards
from clickmill.llm.token_store import read_tokens, write_tokens
from clickmill.llm.tokens import Vocabulary
from clickmill.session import make_scratch_folder

EOS_TOKEN_ID = 2
NUM_SHARDS = 16
QUERY_EVERY = 50

LOWERED_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
WORDS_SQL = rf"regexp_extract_all({LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    model = train_language_model(docs.filter(fold != 0))
    return identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 over three-word shingles."""
    groups = find_similar_groups(
        load(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select(
        "doc.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 2], ' ')
         FOR n IN range(1, greatest(len(words) - 1, 2))]) AS gram
    FROM (SELECT doc_id, regexp_extract_all({LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(gram) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT source, target
    FROM (SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
          FROM shingles a JOIN shingles b USING (gram) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC, then read back their token counts and checksums."""
    vocabulary = Vocabulary.named("byte_bpe_50k.json", EOS_TOKEN_ID, by_word=True)
    path = f"{make_scratch_folder(spark)}/tokens"
    write_tokens(load(spark, data_dir, "documents"), vocabulary, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", _crc32_of_ids(col("ids")).alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    overlaps = find_overlaps(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH passages AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[n:n + 9], ' ')
         FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM (SELECT item_id, {WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
texts AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN starts]) AS run
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM texts JOIN (SELECT DISTINCT size FROM passages) ON size <= len(words))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM runs JOIN passages USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every HTML page."""
    extracted = extract_main_text(load(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, using its full text as the query."""
    docs = load(spark, data_dir, "documents")
    query_docs = docs.filter(col("doc_id") % QUERY_EVERY == 0)
    return search(
        build_index(docs), query_docs.select(col("doc_id").alias("query_id"), "text")
    )


RELATED_DOCUMENTS_SQL = f"""
WITH texts AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
counts AS (
    SELECT doc_id, size, term, count(*) AS n
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS term FROM texts) GROUP BY ALL),
shares AS (
    SELECT doc_id, term,
           ln(((SELECT count(*) FROM texts) + 1) / (count(*) OVER (PARTITION BY term) + 0.5))
           * 2.2 * n / (n + 0.3 + 0.9 * size / (SELECT avg(len(words)) FROM texts)) AS share
    FROM counts),
scores AS (
    SELECT asked.doc_id AS query_id, shares.doc_id, round(sum(share), 6) AS score
    FROM counts asked JOIN shares USING (term) WHERE asked.doc_id % {QUERY_EVERY} = 0 GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to two regions of eight shards, and report their shard after adding a 17th.

    The 17th shard is the only one in a new third region, so rows can move only to that shard.
    """
    sharded = assign_shards(
        load(spark, data_dir, "documents"), ShardTree.regular(NUM_SHARDS)
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.regular(NUM_SHARDS + 1).locate(col("doc_id")).alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and report each segment's position."""
    return packed_segments(load(spark, data_dir, "documents")).drop("ids")


def packed_segments(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return one row per segment, with its `ids` sliced from the sequence."""
    vocabulary = Vocabulary.named("word_bpe_49k.json", EOS_TOKEN_ID, by_word=True)
    sequences = packing.pack_examples(docs, vocabulary)
    bytes_per_id = packing.ID_BYTES
    ids = substr("ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id)
    return sequences.select("sequence_id", "ids", inline("segments")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def _crc32_of_ids(ids: Column) -> Column:
    """Compute the CRC-32 of a token id array encoded as little-endian uint32 values."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in bounds], pa.int64()
        )

    return compute_checksums(ids)
