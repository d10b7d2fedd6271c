"""Tests for winnowing, checked against a brute-force search. Benchmark items are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from clickmill.llm.decontamination import drop_contaminated, find_overlaps, winnow
from tests.frames import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    keeps_clashing_columns,
    random_text,
    collect_dicts,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = random_text(50, 30).split()


def brute_force(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1)])
def test_overlaps_match_brute_force(spark, window, gram):
    items = [(n, random_text(-n, 8 + n, vocabulary=2)) for n in range(8)]
    items += [(20, " ".join(PASSAGE))] * 2 + [
        (21, "la " * 30),
        (22, "Repeated, ROW"),
        (23, "one"),
    ]
    items += [
        (None, "without an id"),
        (24, None),
        (25, "..."),
        (26, "ÉCOLE"),
        (20, "least id"),
    ]
    docs = [(n, random_text(1_000 + n, n, vocabulary=2)) for n in range(60)]
    for n in range(22):
        docs.append(
            (
                100 + n,
                f"{random_text(n, n % 4)} {'-'.join(PASSAGE[n : n + 9 + n % 3]).upper()}",
            )
        )
    # A passage split across two documents must not match either of them.
    docs += [
        (200, " ".join(PASSAGE[:5])),
        (201, " ".join(PASSAGE[5:10])),
        (202, "la " * 500),
    ]
    docs += EDGE_CASE_DOCS
    overlaps_df = find_overlaps(
        make_corpus(spark, docs), make_df(spark, ITEMS_SCHEMA, items), window, gram
    )
    actual = collect_tuples(overlaps_df, "doc_id", "n_words", "hit_words", "item_ids")
    assert Counter(map(repr, actual)) == Counter(
        map(repr, brute_force(docs, items, window))
    )


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    ngram_hashes = np.array([7, 3, 9, 3, 8, 8, 6, 9], np.uint64)
    assert winnow(ngram_hashes, np.arange(6), 3).tolist() == [1, 3, 6]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_text = " ".join(PASSAGE[3:13])
    docs_df = make_corpus(
        spark,
        [
            (1, contaminated_text),
            (1, "clean"),
            (None, contaminated_text),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_rows = collect_dicts(
        drop_contaminated(
            docs_df, make_df(spark, ITEMS_SCHEMA, [(1, " ".join(PASSAGE))])
        )
    )
    expected = Counter([(1, "clean"), (None, None), (2, ""), (2, "")])
    assert Counter((row["doc_id"], row["text"]) for row in clean_rows) == expected
    assert keeps_clashing_columns(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_tuples(
            find_overlaps(
                make_corpus(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b")])
            )
        )
        == []
    )
    overlaps_df = find_overlaps(
        make_corpus(spark, [(1, "a b"), (2, None)]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert sorted(collect_tuples(overlaps_df.drop("text_hash"))) == [
        (1, 2, [], []),
        (2, 0, [], []),
    ]
