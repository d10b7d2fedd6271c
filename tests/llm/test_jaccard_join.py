"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from clickmill.llm import jaccard_join, shingles
from clickmill.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from tests.frames import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    connected_components,
    make_corpus,
    replace_words,
    id_order,
    keeps_clashing_columns,
    random_text,
    collect_dicts,
    tokenize_words,
)


def brute_force(docs, shingle_size, threshold):
    shingle_sets = []
    for _, text in docs:
        words = tokenize_words(text, r"[^\x20\x09-\x0D]+")
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
    )
    groups = connected_components(range(len(docs)), edges)
    return Counter(
        (
            docs[i][0],
            len(shingle_sets[i]),
            min((docs[j][0] for j in group), key=id_order),
        )
        for i, group in groups.items()
    )


def make_overlapping_texts():
    """Generate texts with similarities above and below the threshold.

    Includes edited variants, sliding windows, prefixes and very short texts.
    """
    rng = random.Random(7)
    texts = [random_text(seed, rng.randrange(1, 9), vocabulary=3) for seed in range(60)]
    for seed in range(3):
        base_text = random_text(100 + seed, 90)
        edits = (rng.sample(range(90), rng.randrange(4)) for _ in range(30))
        texts += [
            replace_words(base_text, *positions, mark=rng.choice("xy"))
            for positions in edits
        ]
        texts += [
            " ".join(base_text.split()[:count]) for count in (11, 12, 13, 20, 22, 24)
        ]
    words = random_text(200, 160).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 60, 5)]
    rng.shuffle(texts)
    return [*texts, "A\tTEXT  without\nan id", "école", "ÉCOLE"]


@pytest.mark.parametrize(
    ("size", "threshold", "fragments"), [(3, "0.9", 8), (2, "0.6", 3)]
)
def test_groups_match_brute_force(spark, monkeypatch, size, threshold, fragments):
    monkeypatch.setattr(shingles, "POSTINGS_PER_RANGE", 10_000)
    docs = [*enumerate(make_overlapping_texts()), *EDGE_CASE_DOCS]
    groups_df = find_similar_groups(
        make_corpus(spark, docs).repartition(3), size, float(threshold), fragments
    )
    actual = Counter(
        collect_tuples(groups_df, "doc.doc_id", "n_shingles", "leader.doc_id")
    )
    assert actual == brute_force(docs, size, Fraction(threshold))


def test_deduplicates_large_group_with_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(*args):
        pair_counts.append(args[-1].count())
        return original_links(*args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    base_text = random_text(3, 120)
    near_duplicates = [
        (n, replace_words(base_text, n % 120, mark=f"v{n}x")) for n in range(5, 605)
    ]
    exact_duplicates = [(n, base_text) for n in range(605, 900)]
    edge_cases = [
        (5, near_duplicates[0][1]),
        (1, None),
        (2, ""),
        (3, ""),
        (None, "alone"),
        (None, base_text),
    ]
    deduplicated_rows = collect_dicts(
        drop_near_duplicates(
            make_corpus(spark, near_duplicates + exact_duplicates + edge_cases)
        )
    )
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=id_order) == [
        1,
        2,
        3,
        5,
        None,
    ]
    assert keeps_clashing_columns(deduplicated_rows)
    assert len(near_duplicates) <= sum(pair_counts) < 10 * len(near_duplicates)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_matches(spark, docs):
    actual = collect_tuples(
        find_similar_groups(make_corpus(spark, docs)), "n_shingles", "leader.doc_id"
    )
    assert sorted(actual) == [(0, doc_id) for doc_id, _ in docs]
