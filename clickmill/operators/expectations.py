"""Named data quality rules, with helpers to drop, label or count the rows that fail them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    struct,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that every row should satisfy. A null result counts as a failure."""

    name: str
    predicate: str

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that fail the rule."""
        return expr(f"({self.predicate}) IS NOT TRUE")


def all_pass(rules: Sequence[Rule]) -> Column:
    """Combine the rules with a plain AND, so that Spark can apply predicate pushdown."""
    return expr(" AND ".join(f"({rule.predicate})" for rule in rules) or "true")


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop the rows that fail any rule."""
    return df.filter(all_pass(rules))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of a row's failed rules in order, or null if all pass."""
    names = concat_ws(",", *(when(rule.fails(), rule.name) for rule in rules))
    return nullif(names, lit(""))


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count `passed_rows` and `failed_rows` per group and `rule_name` in a single pass.

    Supports batch and streaming input. Rules are evaluated independently, so a row that fails two
    rules is counted under both.
    """
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(~rule.fails()).alias("passed_rows"),
            count_if(rule.fails()).alias("failed_rows"),
        )
        for rule in rules
    ]
    aggregated = df.groupBy(*by).agg(array(*rule_counts).alias("outcomes"))
    return aggregated.select(*by, inline("outcomes"))
