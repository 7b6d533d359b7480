"""Named validation rules for batch and streaming DataFrames.

A rule maps a name to a SQL condition. A row passes only if the condition is true, so a condition
that evaluates to null counts as a failure.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lit, when

Rules = Mapping[str, str]


def passes_all(rules: Rules) -> Column:
    return reduce(and_, map(expr, rules.values()), lit(True))


def violates_rule(condition: Column | str) -> Column:
    condition = expr(condition) if isinstance(condition, str) else condition
    return ~condition.eqNullSafe(True)


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. The predicates are pushed down to the scan."""
    return df.filter(passes_all(rules))


def filter_invalid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with comma-separated rule names in ``failed_rules``."""
    failed_rules = [
        when(violates_rule(condition), name) for name, condition in rules.items()
    ]
    invalid_df = df.filter(violates_rule(passes_all(rules)))
    return invalid_df.withColumn("failed_rules", concat_ws(",", *failed_rules))


def failure_counts(rules: Rules) -> list[Column]:
    """Return aggregates for ``total_rows`` and each rule's failure count, aliased by rule name."""
    failure_aggs = [
        count_if(violates_rule(condition)).alias(name)
        for name, condition in rules.items()
    ]
    return [count("*").alias("total_rows"), *failure_aggs]


def metrics_by_rule(counts: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot a ``failure_counts`` row into ``rule_name``, ``passed`` and ``failed`` per rule."""
    by_rule = counts.unpivot("total_rows", list(rules), "rule_name", "failed")
    passed = col("total_rows") - col("failed")
    return by_rule.select("rule_name", passed.alias("passed"), "failed")


def rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that pass and fail each rule in a single scan."""
    return metrics_by_rule(df.agg(*failure_counts(rules)), rules)
