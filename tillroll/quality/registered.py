"""Run the user-defined suites registered in the ``suite_rules`` table.

The number of rules is unbounded, so distinct rules are fetched in batches. Each batch is evaluated in one scan
per table, and the counts are joined back to the definitions. An invalid rule fails its own suite without
affecting the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, col, get, lit, sha2, struct, to_json

from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.skew import skew_join
from tillroll.quality.rules import Between, InSet, MatchesRegex, NotNull, Rule, Unique
from tillroll.quality.validation import count_unexpected
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import scratch_folder

# Keeps the code that Spark generates for a scan small enough to compile quickly.
RULES_PER_SCAN = 90
_DEFINITION_COLUMNS = (
    "table_name",
    "column_name",
    "kind",
    "min_value",
    "max_value",
    "regex",
    "value_set",
)
_COUNTS_SCHEMA = "rule string, element_count long, unexpected_count long"


def run_registered_rules(
    definitions_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one result per rule definition, with null counts if it is invalid. Duplicate rules are evaluated once."""
    spark = definitions_df.sparkSession
    scratch_dir = scratch_folder(definitions_df.sparkSession, "rule-counts")
    definitions_df = definitions_df.withColumn(
        "rule", sha2(to_json(struct(*_DEFINITION_COLUMNS)), 256)
    )
    distinct_rules_df = (
        definitions_df.select("rule", *_DEFINITION_COLUMNS)
        .distinct()
        .sortWithinPartitions("table_name", "column_name")
    )
    rule_iterator = distinct_rules_df.toLocalIterator()
    while True:
        batch = list(islice(rule_iterator, RULES_PER_SCAN))
        _evaluate_rule_batch(spark, batch, tables).write.parquet(
            scratch_dir, mode="append"
        )
        if len(batch) < RULES_PER_SCAN:
            break

    counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(scratch_dir)
    results_df = skew_join(
        definitions_df.select("rule_id", "suite", "rule"), counts_df, "rule", "left"
    )
    results_df = results_df.withColumn("success", col("unexpected_count").eqNullSafe(0))
    suite_status_df = results_df.groupBy("suite").agg(
        bool_and("success").alias("suite_success")
    )
    return skew_join(
        results_df, suite_status_df, "suite", keys_like=definitions_df
    ).select(
        "rule_id",
        "suite",
        "element_count",
        "unexpected_count",
        "success",
        "suite_success",
    )


def _evaluate_rule_batch(
    spark: SparkSession, batch: list[Row], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the counts for each valid rule in a batch of distinct definitions."""
    count_dfs = [create_small_df(spark, [], _COUNTS_SCHEMA)]
    for table_name, df in tables.items():
        rules = {
            row.rule: _parse_rule(spark, row)
            for row in batch
            if row.table_name == table_name
        }
        if valid_rules := {
            rule_hash: rule
            for rule_hash, rule in rules.items()
            if rule and rule.fits(df.schema)
        }:
            counts_df = count_unexpected(df, list(valid_rules.values()))
            count_dfs.append(
                counts_df.withColumn(
                    "rule", get(lit(list(valid_rules)), col("rule_no"))
                ).drop("rule_no")
            )
    return union_by_name(*count_dfs)


def _parse_rule(spark: SparkSession, row: Row) -> Rule | None:
    """Parse a row into a rule. Return None if its kind is unknown or an argument is missing or malformed."""
    match row.kind:
        case NotNull.kind:
            return NotNull(row.column_name)
        case Unique.kind:
            return Unique(row.column_name)
        case Between.kind:
            return Between(row.column_name, row.min_value, row.max_value)
        case MatchesRegex.kind if row.regex is not None and _is_valid_java_regex(
            spark, row.regex
        ):
            return MatchesRegex(row.column_name, row.regex)
        case InSet.kind if row.value_set is not None:
            return InSet(
                row.column_name,
                tuple(value for value in row.value_set if value is not None),
            )
    return None


def _is_valid_java_regex(spark: SparkSession, regex: str) -> bool:
    """Check that the pattern compiles on the JVM, since Spark uses Java's regex dialect."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex)
    except (IllegalArgumentException, Py4JJavaError):
        return False
    return True


def expect_registered_suites(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run every rule in ``suite_rules`` against the bronze tables and report whether each suite passed."""
    tables = Bronze.of(spark, data_dir, warehouse_dir).by_name()
    return run_registered_rules(read_table(spark, data_dir, "suite_rules"), tables)
