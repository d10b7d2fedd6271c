"""Tests for sharded BM25 search, checked against brute-force scoring of every document."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import search as searching
from clickmill.llm.search import Bm25, IndexShard, build_index, search
from tests.frames import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, id_order, tokenize_words

QUERIES_SCHEMA = "query_id long, text string"


def zipf_texts(seed, count, word_limit):
    rng = random.Random(seed)
    lengths = [rng.randrange(1, word_limit) for _ in range(count)]
    return [
        " ".join(f"t{int(2_000 ** rng.random())}" for _ in range(n)) for n in lengths
    ]


def brute_force_bm25(docs, queries, k):
    doc_terms = [(doc_id, Counter(tokenize_words(text))) for doc_id, text in set(docs)]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_terms) / len(
        doc_terms
    )
    for query_id, text in set(queries):
        hits = []
        for doc_id, term_freqs in doc_terms:
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            term_scores = [
                math.log((len(doc_terms) + 1) / (doc_freqs[term] + 0.5))
                * 2.2
                * tf
                / (tf + length_norm)
                for term in set(tokenize_words(text))
                if (tf := term_freqs[term])
            ]
            hits += [(doc_id, round(sum(term_scores), 6))] * bool(term_scores)
        hits.sort(key=lambda hit: (-hit[1], id_order(hit[0])))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


@pytest.mark.parametrize(("shard_bytes", "k"), [(1 << 25, 3), (200_000, 10)])
def test_results_match_brute_force(spark, monkeypatch, shard_bytes, k):
    monkeypatch.setattr(searching, "MERGE_FAN_IN", 2)
    texts = zipf_texts(1, 600, 80)
    docs = [*enumerate(texts + [texts[0]] * 100), (None, texts[1]), *EDGE_CASE_DOCS]
    queries = [
        *enumerate(zipf_texts(2, 30, 5) + texts[:20]),
        (60, None),
        (61, ""),
        (62, "unknown"),
    ]
    queries += [(None, "The ID"), (63, "repeated"), (63, "repeated"), (63, "ÉCOLE")]
    index = build_index(make_corpus(spark, docs), shard_bytes)
    results_df = search(
        index, make_df(spark, QUERIES_SCHEMA, queries), k, block_bytes=shard_bytes // 8
    )
    assert_same_rows(results_df, brute_force_bm25(docs, queries, k))


def test_most_matching_documents_are_pruned_before_full_scoring(spark):
    index_parts = build_index(
        make_corpus(spark, enumerate(zipf_texts(3, 4_000, 80)))
    ).parts.toArrow()
    bm25 = Bm25(4_000, 160_000, 1.2, 0.75)
    shard = IndexShard(index_parts, bm25)
    terms = np.argsort(-shard.frequencies)[[0, 1, 2, 150, 300]]
    shard.top(terms, bm25.weights(shard.frequencies[terms]), 10)
    assert shard.fully_scored < shard.frequencies[terms[0]] / 10


def test_score_threshold_reduces_scoring_and_keeps_qualifying_hits(spark):
    index_parts = build_index(
        make_corpus(spark, enumerate(zipf_texts(3, 4_000, 80)))
    ).parts.toArrow()
    bm25 = Bm25(4_000, 160_000, 1.2, 0.75)
    baseline_shard = IndexShard(index_parts, bm25)
    thresholded_shard = IndexShard(index_parts, bm25)
    terms = np.argsort(-baseline_shard.frequencies)[[0, 1, 2, 150, 300]]
    weights = bm25.weights(baseline_shard.frequencies[terms])
    top_docs, scores = baseline_shard.top(terms, weights, 10)
    actual, _ = next(
        thresholded_shard.tops(terms, weights, [np.arange(5)], scores[[1]], 10)
    )
    assert actual.tolist() == top_docs[scores >= scores[1]].tolist()
    assert thresholded_shard.fully_scored < baseline_shard.fully_scored


@pytest.mark.parametrize(
    ("shards", "blocks"), [(1, 1), (23, 1), (270, 6), (5_000, 100)]
)
def test_passes_cover_each_shard_once_and_limit_replication_to_index_size(
    shards, blocks
):
    passes = list(searching._plan_search_passes(shards, blocks, cores=12))
    assert [shard for pass_shards in passes for shard in pass_shards] == list(
        range(shards)
    )
    assert max(map(len, passes)) * blocks <= shards


def test_search_decodes_only_posting_lists_for_query_terms(spark):
    texts = [
        " ".join(f"t{(7 * n + i) % 9_000}" for i in range(400)) for n in range(2_000)
    ]
    index_parts = build_index(make_corpus(spark, enumerate(texts))).parts.toArrow()
    query_block = build_index(make_corpus(spark, [(0, texts[5])])).parts.toArrow()
    index_parts = index_parts.append_column("block", index_parts["shard"])
    query_block = query_block.append_column(
        "corpus_frequencies", query_block["frequencies"]
    )
    tracemalloc.start()
    try:
        results = searching._search_shard(
            index_parts, query_block, Bm25(2_000, 800_000, 1.2, 0.75), 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [hit["doc_id"] for hit in results["hits"][0].as_py()] == [5]
    assert peak_bytes < 8 * 800_000


def test_queries_without_hits_retain_no_scores_in_memory(spark):
    index_parts = build_index(
        make_corpus(spark, enumerate(zipf_texts(3, 4_000, 80)))
    ).parts.toArrow()
    bm25 = Bm25(4_000, 160_000, 1.2, 0.75)
    num_queries = 2_000
    shard = IndexShard(index_parts, bm25)
    terms = np.argsort(-shard.frequencies)[[0, 1, 2, 150, 300]]
    weights = bm25.weights(shard.frequencies[terms])
    score_thresholds = np.full(num_queries, 1_000.0)
    tracemalloc.start()
    try:
        results = list(
            shard.tops(
                terms, weights, [np.arange(5)] * num_queries, score_thresholds, 10
            )
        )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [len(hits) for hits, _ in results] == [0] * num_queries
    assert retained_bytes < 1_000 * num_queries


def test_handles_empty_index_or_queries(spark):
    assert (
        collect_tuples(
            search(
                build_index(make_corpus(spark, [(1, "a")])),
                make_df(spark, QUERIES_SCHEMA, []),
            )
        )
        == []
    )
    for docs in ([], [(1, None)]):
        index = build_index(make_corpus(spark, docs))
        assert (
            collect_tuples(search(index, make_df(spark, QUERIES_SCHEMA, [(1, "a")])))
            == []
        )
