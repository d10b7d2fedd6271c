"""Logistic regression shared by the session models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit


def fit_probability(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return P(`label_col` = 1) as an expression of `feature_cols`.

    If either class is missing from `training_df`, return the Laplace-smoothed positive rate.
    """
    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))

    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(labelCol=label_col, regParam=1e-3, tol=1e-3).fit(
        assembled_df
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
