"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. Feature
hashing fixes the model size, and scoring needs no shuffle, so hot hosts do not cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from clickmill.llm.frames import row_struct

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (end of the host up to `?` or `#`); empty if the URL has no `://`."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Scores URLs, falling back to `blocked_share` if the training data was missing a class."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return df.withColumn("block_probability", lit(self.blocked_share))
        scored_df = self.regression.transform(
            _with_features(df, self.regression.numFeatures)
        )
        probability = vector_to_array(col("probability"))[1]
        return scored_df.select(*df.columns, probability.alias("block_probability"))


def train_url_classifier(
    labelled_df: DataFrame, num_features: int = 1 << 16, reg_param: float = 1e-4
) -> UrlClassifier:
    """Train a classifier on `url` and `blocked`, ignoring rows where either is null."""
    url = col("url")
    training_df = labelled_df.dropna(subset=["url", "blocked"]).select(
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        col("blocked").cast("double").alias("label"),
    )
    blocked_share = training_df.agg(avg("label")).first()[0] or 0.0
    if blocked_share in (0.0, 1.0):
        return UrlClassifier(None, blocked_share)
    # Standardizing would give the rarest n-grams the largest values.
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    return UrlClassifier(
        regression.fit(_with_features(training_df, num_features)), blocked_share
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` for each row's `url`.

    The longest matching rule applies, with ties going to the first one listed. If none matches,
    `rule` is null and the URL is blocked when its probability exceeds `threshold`. URLs that are
    null or lack `://` are scored with an empty host and path. Existing columns with these five
    names are replaced, and duplicate rows are preserved. Empty input produces empty output.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    row = row_struct(pages, "host", "path", "rule", "verdict", "block_probability")
    parsed_df = pages.select(
        row, url_host(url).alias("host"), url_path(url).alias("path")
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = (
        when(rule.fits(host, path), build_decision(rule.name, lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        classifier.score(parsed_df)
        .withColumn(
            "decision", coalesce(*rule_decisions, build_decision(None, model_verdict))
        )
        .select("row.*", "host", "path", "decision.*", "block_probability")
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add hashed n-gram features, L2-normalized so that URL length does not inflate confidence."""
    ngrams = concat(
        *(
            _tagged_ngrams(column, size)
            for column in ("host", "path")
            for size in NGRAM_SIZES
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="hashed", numFeatures=num_features, binary=True
    )
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    return normalizer.transform(hashing_tf.transform(df.withColumn("grams", ngrams)))


def _tagged_ngrams(column: str, size: int) -> Column:
    """Return character n-grams with boundary markers, each prefixed with the column name."""
    padded = concat(lit("^"), column, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{column} "), ngram))
