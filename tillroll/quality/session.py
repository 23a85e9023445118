"""Validation sessions: run named suites, collect the results and store them as one report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.layers.bronze import Bronze
from tillroll.operators.concurrent import run_concurrently
from tillroll.operators.frames import create_small_df
from tillroll.quality.rules import Rule, Suite
from tillroll.quality.suites import built_in_checks
from tillroll.quality.validation import count_unexpected
from tillroll.storage.warehouse import Warehouse

VALIDATIONS = "quality.validations"
RULE_RESULTS = "quality.rule_results"


@dataclass(frozen=True)
class RuleResult:
    rule: Rule
    element_count: int
    unexpected_count: int

    @property
    def counts(self) -> tuple[int, int]:
        return self.element_count, self.unexpected_count

    @property
    def success(self) -> bool:
        return self.unexpected_count == 0


@dataclass(frozen=True)
class Validation:
    """The result of a single suite run. ``validated_at`` is in UTC."""

    suite: str
    validated_at: datetime
    results: tuple[RuleResult, ...]

    @property
    def failed_rules(self) -> int:
        return sum(not result.success for result in self.results)

    @property
    def success(self) -> bool:
        return self.failed_rules == 0


class ValidationSession:
    """Runs suites and tracks their results. Rules are evaluated on the cluster; the driver keeps two counts per rule."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.started_at = _utc_now()
        self.validations: list[Validation] = []
        self._suites: dict[str, Suite] = {}

    def register(self, name: str, *rules: Rule) -> Suite:
        """Create or extend the named suite, skipping duplicate rules, and return it."""
        existing_rules = self._suites[name].rules if name in self._suites else ()
        self._suites[name] = Suite(
            name, tuple(dict.fromkeys((*existing_rules, *rules)))
        )
        return self._suites[name]

    def validate(self, tables: Mapping[str, DataFrame]) -> list[Validation]:
        """Run the named suites against their tables concurrently. A failed suite does not stop the others."""
        tasks = [
            partial(_run_suite, self._suites[name], table)
            for name, table in tables.items()
        ]
        validations = run_concurrently(self.spark, *tasks)
        self.validations += validations
        return validations

    def summary(self) -> DataFrame:
        """Return one row per validation, each including the session totals."""
        total = len(self.validations)
        successful = sum(run.success for run in self.validations)
        return create_small_df(
            self.spark,
            [
                (
                    run.suite,
                    len(run.results),
                    run.failed_rules,
                    run.success,
                    total,
                    successful,
                    total - successful,
                )
                for run in self.validations
            ],
            "suite string, rules long, failed_rules long, success boolean,"
            " total_validations long, successful long, failed long",
        )

    def store(self, warehouse: Warehouse) -> None:
        """Append the per-suite and per-rule results to the warehouse's validation history tables."""
        suite_results_df = create_small_df(
            self.spark,
            [
                (self.started_at, run.suite, run.validated_at, run.success)
                for run in self.validations
            ],
            "session timestamp_ntz, suite string, validated_at timestamp_ntz, success boolean",
        )
        rule_results_df = create_small_df(
            self.spark,
            [
                (
                    self.started_at,
                    run.suite,
                    result.rule.column,
                    result.rule.kind,
                    *result.counts,
                    result.success,
                )
                for run in self.validations
                for result in run.results
            ],
            "session timestamp_ntz, suite string, column_name string, kind string,"
            " element_count long, unexpected_count long, success boolean",
        )
        with warehouse.transaction() as transaction:
            transaction.together(
                lambda: transaction.append(VALIDATIONS, suite_results_df.coalesce(1)),
                lambda: transaction.append(RULE_RESULTS, rule_results_df.coalesce(1)),
            )


def run_validation_session(
    warehouse: Warehouse, checks: Mapping[Suite, DataFrame]
) -> ValidationSession:
    """Register the suites, validate their tables and store the results."""
    session = ValidationSession(warehouse.spark)
    for suite in checks:
        session.register(suite.name, *suite.rules)
    session.validate({suite.name: table for suite, table in checks.items()})
    session.store(warehouse)
    return session


def _run_suite(suite: Suite, table: DataFrame) -> Validation:
    counts = (
        {row.rule_no: row for row in count_unexpected(table, suite.rules).collect()}
        if suite.rules
        else {}
    )
    results = [
        RuleResult(rule, counts[index].element_count, counts[index].unexpected_count)
        for index, rule in enumerate(suite.rules)
    ]
    return Validation(suite.name, _utc_now(), tuple(results))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def validation_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the four built-in suites in one session, store the results, and summarise them per suite."""
    checks = built_in_checks(Bronze.of(spark, data_dir, warehouse_dir))
    return run_validation_session(Warehouse.at(spark, warehouse_dir), checks).summary()
