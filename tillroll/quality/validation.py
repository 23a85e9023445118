"""Evaluate rules against a table of any size.

All row-level rules are evaluated in a single scan. Each uniqueness rule adds one grouped count on its
column, where partial aggregation reduces a hot key to one row per task before the shuffle. If
``WEIGHT_COLUMN`` is present, each row counts as that many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import skew_join
from tillroll.operators.weighted import count_weighted, get_row_weight
from tillroll.quality.rules import RowRule, Rule, Suite


def count_unexpected(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``element_count`` and ``unexpected_count`` per ``rule_no``, the rule's index in ``rules``.

    If ``by`` is given, rows are grouped by those columns and each group is validated independently.
    """
    incompatible_rules = [rule for rule in rules if not rule.fits(df.schema)]
    if incompatible_rules:
        raise ValueError(
            f"These rules don't fit {df.schema.simpleString()}: {incompatible_rules}"
        )
    row_rules = {
        index: rule for index, rule in enumerate(rules) if isinstance(rule, RowRule)
    }
    count_dfs = [
        _count_duplicates(df, index, rule, by)
        for index, rule in enumerate(rules)
        if index not in row_rules
    ]
    if row_rules:
        count_dfs.append(_count_row_violations(df, row_rules, by))
    return union_by_name(*count_dfs)


def validate(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Run a suite and return the counts and ``success`` flag for each rule and ``by`` group."""
    rule_index = col("rule_no")
    return count_unexpected(df, suite.rules, by).select(
        *by,
        lit(suite.name).alias("suite"),
        get(lit([rule.column for rule in suite.rules]), rule_index).alias(
            "column_name"
        ),
        get(lit([rule.kind for rule in suite.rules]), rule_index).alias("kind"),
        "element_count",
        "unexpected_count",
        (col("unexpected_count") == 0).alias("success"),
    )


def get_failing_rows(df: DataFrame, rules_by_flag: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that violate any rule, with a non-null boolean column for each key of ``rules_by_flag``."""
    flagged_df = df
    for flag, rule in rules_by_flag.items():
        if isinstance(rule, RowRule):
            flagged_df = flagged_df.withColumn(flag, rule.is_broken())
        else:
            duplicates_df = (
                df.groupBy(rule.column)
                .agg((count("*") > 1).alias(flag))
                .where(col(flag))
            )
            flagged_df = skew_join(
                flagged_df, duplicates_df, rule.column, "left", keys_like=df
            ).fillna({flag: False})
    return flagged_df.where(greatest(*rules_by_flag, lit(False))).select(
        *df.columns, *rules_by_flag
    )


def get_unexpected_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each unexpected ``value`` per ``rule_no``, cast to string, with its row count in ``rows``."""

    def build_candidate(rule_index: int, rule: Rule) -> Column:
        value = col(rule.column)
        is_candidate = (
            rule.is_broken() if isinstance(rule, RowRule) else value.isNotNull()
        )
        return when(
            is_candidate,
            struct(
                lit(rule_index).alias("rule_no"), value.cast("string").alias("value")
            ),
        )

    candidates = array(
        *(build_candidate(index, rule) for index, rule in enumerate(rules))
    )
    candidates_df = df.select(
        inline(candidates), get_row_weight(df).alias("rows")
    ).dropna(subset="rule_no")
    min_rows = get(
        lit([1 if isinstance(rule, RowRule) else 2 for rule in rules]), col("rule_no")
    )
    return (
        candidates_df.groupBy("rule_no", "value")
        .agg(F.sum("rows").alias("rows"))
        .where(col("rows") >= min_rows)
    )


def _count_row_violations(
    df: DataFrame, rules: Mapping[int, RowRule], by: Sequence[str]
) -> DataFrame:
    violation_counts = [
        struct(
            lit(index).alias("rule_no"),
            count_weighted(df, rule.is_broken()).alias("unexpected_count"),
        )
        for index, rule in rules.items()
    ]
    totals_df = df.groupBy(*by).agg(
        count_weighted(df).alias("element_count"),
        array(*violation_counts).alias("rules"),
    )
    return totals_df.select(*by, "element_count", inline("rules"))


def _count_duplicates(
    df: DataFrame, rule_index: int, rule: Rule, by: Sequence[str]
) -> DataFrame:
    value_counts_df = df.groupBy(*by, col(rule.column).alias("_value")).agg(
        count_weighted(df).alias("_rows")
    )
    is_duplicate = col("_value").isNotNull() & (col("_rows") > 1)
    return value_counts_df.groupBy(*by).agg(
        lit(rule_index).alias("rule_no"),
        coalesce(F.sum("_rows"), lit(0)).alias("element_count"),
        coalesce(F.sum(when(is_duplicate, col("_rows"))), lit(0)).alias(
            "unexpected_count"
        ),
    )
