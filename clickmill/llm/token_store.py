"""Store a tokenized corpus as ORC files, sorted by ascending `doc_id`.

    <path>/documents/   one row per document, with its token ids as run-length encoded integers
    <path>/parts/       one row per write task, with its starting token offset in the corpus

Stripes are the unit of read parallelism. Within a stripe, the row index stores min/max statistics
and a Bloom filter on `doc_id` for every `index_rows` rows, so predicate pushdown on `doc_id` can
skip files, stripes and row groups using metadata alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from clickmill.llm.arrays import chunk_batches, to_list_array
from clickmill.llm.frames import select_corpus_columns
from clickmill.llm.tokens import CHUNK_BYTES, Vocabulary

DOCUMENTS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start long"


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    stripe_bytes: int = 16 << 20,
    index_rows: int = 1_000,
) -> None:
    """Tokenize each document, append the end-of-document token, and write to a new directory.

    Null or empty text produces only the end-of-document token. Null `doc_id` values sort last,
    ties are broken by text hash, and duplicate rows are preserved. Each document is one row,
    regardless of length. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = vocabulary.share(spark)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            ids, offsets = get_encoder().encode_documents(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": chunk["part"],
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(offsets, ids),
                }
            )
            tokens_written += len(ids)

    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_rows,
        "orc.row.index.stride": index_rows,
        "orc.bloom.filter.columns": "doc_id",
    }
    (
        select_corpus_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(encode_batches, DOCUMENTS_SCHEMA)
        .write.options(**orc_options)
        .orc(f"{path}/documents")
    )
    # Write `parts` last so that an incomplete store cannot be read.
    # The unpartitioned window only holds one row per task.
    part_sizes_df = (
        _read_documents(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.orc(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`."""
    parts_df = spark.read.schema(PARTS_SCHEMA).orc(f"{path}/parts")
    start = col("part_start") + col("start_in_part")
    joined_df = _read_documents(spark, path).join(broadcast(parts_df), "part")
    return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{path}/documents")
