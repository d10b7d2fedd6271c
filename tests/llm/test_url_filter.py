"""Tests for the URL filter rules and classifier. All URLs and labels are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from clickmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    train_url_classifier,
)
from tests.frames import assert_same_rows, make_df, collect_tuples

LABELS_SCHEMA = "url string, blocked boolean"


def labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        topics = (
            ("casino", "pills", "betting") if i % 2 else ("garden", "museum", "physics")
        )
        name = "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        template = rng.choice(
            ["https://{0}-{1}.test/{2}", "http://www.{1}.test/{0}/{2}?q=1"]
        )
        yield template.format(rng.choice(topics), name, i // 2), bool(i % 2)


def test_ngram_classifier_generalizes_to_unseen_hosts_and_paths(spark):
    edge_case_labels = [(None, True), ("http://casino.test/", None), ("", False)]
    classifier = train_url_classifier(
        make_df(spark, LABELS_SCHEMA, [*labelled_urls(1, 120), *edge_case_labels])
    )
    edge_case_rows = [
        (None, None),
        ("", None),
        ("http://a.test/" + "é\n" * 100_000, None),
    ]
    classified_df = classify_urls(
        make_df(spark, LABELS_SCHEMA, [*labelled_urls(2, 200), *edge_case_rows]),
        classifier,
    )
    rows = collect_tuples(classified_df, "blocked", "verdict", "block_probability")
    assert sum(blocked == (verdict == BLOCK) for blocked, verdict, _ in rows) >= 195
    assert len(rows) == 203 and all(0 <= probability <= 1 for *_, probability in rows)
    assert (
        collect_tuples(classify_urls(make_df(spark, LABELS_SCHEMA, []), classifier))
        == []
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(BLOCK, "net"),
        Rule(ALLOW, "shop.net", "/en/"),
        Rule(BLOCK, "shop.net", "/en/"),
    ]
    expected = {
        "https://WWW.Shop.NET/en/A?x=/#y": (
            "www.shop.net",
            "/en/A",
            "shop.net/en/",
            ALLOW,
        ),
        "https://myshop.net/en/a": ("myshop.net", "/en/a", "net/", BLOCK),
        "https://shop.net/EN/a#/en/": ("shop.net", "/EN/a", "net/", BLOCK),
        "https://shop.net?to=http://a.net/": ("shop.net", "", None, ALLOW),
        "x://É.net:80/a\nb": ("É.net:80", "/a\nb", None, ALLOW),
        "://net/": ("net", "/", "net/", BLOCK),
        "shop.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_df(
        spark, "url string", [(url,) for url in expected] * 2
    ).withColumns({name: lit("own") for name in ("host", "verdict", "features", "row")})
    classified_df = classify_urls(
        pages_df, train_url_classifier(make_df(spark, LABELS_SCHEMA, [])), rules
    )
    expected_rows = [
        (url, "own", "own", *classification, 0.0)
        for url, classification in expected.items()
    ]
    assert_same_rows(classified_df, expected_rows * 2)


def test_classifier_trained_on_single_class_predicts_that_class(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [("http://a.test/", True)])
    assert (
        classify_urls(labels_df, train_url_classifier(labels_df)).first().verdict
        == BLOCK
    )
