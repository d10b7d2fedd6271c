"""Tests for the corpus queries on the sample tables, checked against SQL or Python references."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickmill.llm import queries
from clickmill.llm.tokens import Vocabulary
from tests.frames import assert_same_rows, collect_tuples
from tests.llm.corpora import collect_dicts


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def encode_docs(docs, vocabulary_name):
    tokenizer = Tokenizer.from_file(
        Vocabulary.named(vocabulary_name, queries.EOS_TOKEN_ID).path
    )
    texts = [row["text"] or "" for row in docs.values()]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.related_documents, queries.RELATED_DOCUMENTS_SQL),
    ],
    ids=["similar_documents", "benchmark_overlap", "related_documents"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    actual = query(spark, folder).toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in x.to_pylist()] for x in (actual, expected))
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, folder, docs):
    rows = collect_dicts(queries.document_languages(spark, folder))
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs
    }
    assert (
        len(rows) == len(docs)
        and {row["doc_id"]: row["held_out"] for row in rows} == expected_held_out
    )
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_stored_tokens_match_tokenizer_output(spark, folder, docs):
    tokens_by_doc = dict(sorted(encode_docs(docs, "byte_bpe_50k.json").items()))
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = zip(
        tokens_by_doc,
        offsets,
        map(len, tokens_by_doc.values()),
        map(zlib.crc32, tokens_by_doc.values()),
    )
    assert_same_rows(queries.stored_tokens(spark, folder), expected)


def test_page_texts_match_article_blocks(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)) for block in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, folder), expected)


def test_sharding_preserves_documents_and_rebalances_only_to_new_shard(
    spark, folder, docs
):
    rows = collect_dicts(queries.document_shards(spark, folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    assert {row["shard"] for row in rows} == set(range(16))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}
    for row in rows:
        content = docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )


def test_packed_segments_cover_documents_contiguously_and_fill_sequences(
    spark, folder, docs
):
    tokens_by_doc = encode_docs(docs, "word_bpe_49k.json")
    segments = collect_tuples(queries.packed_documents(spark, folder))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_length, _, _ in sorted(segments):
        assert (start, doc_length) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        segments, key=lambda segment: segment[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 4_096
        and np.mean([*sequence_lengths.values()]) > 0.99 * 4_096
    )
