"""Tests for language identification, checked against a reference PPM coder on synthetic text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmill.llm.language_id import (
    ContextTree,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.frames import make_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    keeps_clashing_columns,
    collect_dicts,
)

NGRAM_ORDER = 3
LABELLED_TEXTS = [
    ("en", "the weather in the north is rather nothing to write about"),
    ("en", "another thing that they think through"),
    ("en", "another thing that they think through"),
    ("de", "über schöne straßen und zwischen häusern geht ein mädchen"),
    ("de", "z"),
    ("de", None),
    ("fr", ""),
    (None, "zzzz qqqq"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, "lang string, text string", LABELLED_TEXTS), NGRAM_ORDER
    )


def contexts(text):
    padded = b"\xff" * NGRAM_ORDER + text.encode()
    for i in range(NGRAM_ORDER, len(padded)):
        yield [padded[i - length : i] for length in range(NGRAM_ORDER, -1, -1)], padded[
            i
        ]


def reference_code_length(lang, text):
    counts_by_context = defaultdict(Counter)
    for label, sample in LABELLED_TEXTS:
        for backoff_contexts, byte in (
            contexts(sample) if label == lang and sample else ()
        ):
            for context in backoff_contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for backoff_contexts, byte in contexts(text):
        excluded = set()
        for counts in (
            counts_by_context[context]
            for context in backoff_contexts
            if context in counts_by_context
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(spark, model):
    docs = [
        (1, "they write in the north"),
        (2, "ein schönes haus"),
        (3, "t"),
        *EDGE_CASE_DOCS,
    ]
    rows = collect_dicts(
        identify_languages(
            make_corpus(spark, docs).withColumn("score", lit("old")), model
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(docs)
    assert keeps_clashing_columns(rows)
    for row in rows:
        actual, text = (row["lang_pred"], row["score"], row["bits_per_byte"]), row[
            "text"
        ]
        if not any(map(str.isalpha, text or "")):
            assert actual == ("und", 0, None)
            continue
        (best_bits, best_lang), (other_bits, _) = sorted(
            (reference_code_length(lang, text), lang) for lang in ("de", "en")
        )
        expected = (
            best_lang,
            1 / (1 + 2 ** (best_bits - other_bits)),
            best_bits / len(text.encode()),
        )
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [60, 10_000])
def test_probabilities_sum_to_one_regardless_of_pruning(spark, max_grams):
    pruned_model = train_language_model(
        make_df(spark, "lang string, text string", LABELLED_TEXTS),
        NGRAM_ORDER,
        max_grams,
    )
    assert (
        0 < sum(len(ngrams) for ngrams, _ in pruned_model.counts.values()) <= max_grams
    )
    tree = ContextTree(NGRAM_ORDER, *pruned_model.counts["en"])
    for context in (b" th", b"ing", b"qqh", b"\xff\xff\xff", b"###"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(windows)).sum() == pytest.approx(1)


def test_tie_breaks_alphabetically_and_fails_confidence_filter(spark):
    tied_model = train_language_model(
        make_df(spark, "lang string, text string", [("b", "ab"), ("a", "ab")])
    )
    docs_df = make_corpus(spark, [(1, "ab")])
    assert identify_languages(docs_df, tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert filter_by_language_confidence(docs_df, tied_model).isEmpty()


def test_confidence_filter_keeps_only_known_languages(spark, model):
    docs_df = make_corpus(
        spark, [(1, "they think that"), (2, "東京の天気"), (3, None), (4, "123")]
    )
    filtered_rows = collect_dicts(
        filter_by_language_confidence(docs_df.withColumn("score", lit("own")), model)
    )
    assert [(row["doc_id"], row["lang"], row["score"]) for row in filtered_rows] == [
        (1, "en", "own")
    ]
    assert keeps_clashing_columns(filtered_rows)


def test_handles_empty_training_data_or_corpus(spark, model):
    untrained_model = train_language_model(
        make_df(spark, "lang string, text string", [])
    )
    assert (
        identify_languages(make_corpus(spark, [(1, "word")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert collect_dicts(identify_languages(make_corpus(spark, []), model)) == []
