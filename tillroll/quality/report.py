"""Render a validation session as static HTML: an index and one page per suite.

Suite pages show the most frequent unexpected values. The full set is stored in ``quality.unexpected_values``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from html import escape
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, get, lit, struct

from tillroll.functions.dates import timestamp_literal
from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.top import top_n_per_key
from tillroll.quality.session import (
    Validation,
    ValidationSession,
    run_validation_session,
)
from tillroll.quality.suites import built_in_checks
from tillroll.quality.validation import get_unexpected_values
from tillroll.storage.warehouse import Warehouse

UNEXPECTED_VALUES = "quality.unexpected_values"
EXAMPLES_PER_RULE = 5
_INDEX_FILE = "index.html"
_CSS = (
    "body{font-family:sans-serif;margin:2em}table{border-collapse:collapse}"
    "td,th{border:1px solid #bbb;padding:.4em .8em;text-align:left;vertical-align:top}"
    "code{white-space:pre-wrap;overflow-wrap:anywhere;background:#eee}.passed{color:#060}.failed{color:#b00}"
)


def publish_report(
    warehouse: Warehouse, session: ValidationSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the report to a directory named after the session's start time and return one row per page.

    ``tables`` maps each suite name to its table. The index is written last so that it never has broken links.
    """
    runs = list({run.suite: run for run in session.validations}.values())
    examples = _write_unexpected_values(warehouse, session, runs, tables)
    pages = [
        (
            _suite_file_name(run),
            run.suite,
            len(run.results),
            run.failed_rules,
            _render_suite_page(run, examples),
        )
        for run in runs
    ]
    total_rules = sum(len(run.results) for run in runs)
    total_failed = sum(run.failed_rules for run in runs)
    pages.append(
        (
            _INDEX_FILE,
            None,
            total_rules,
            total_failed,
            _render_index_page(session, runs),
        )
    )

    report_dir = (
        f"{warehouse.root}/reports/validation_{session.started_at:%Y%m%d_%H%M%S_%f}"
    )
    for file_name, *_, html in pages:
        if not warehouse.files.create_text(f"{report_dir}/{file_name}", html):
            raise FileExistsError(f"{report_dir}/{file_name}")
    return create_small_df(
        session.spark,
        [
            (
                file_name,
                suite,
                rule_count,
                failed_count,
                failed_count == 0,
                f"{report_dir}/{file_name}",
                html,
            )
            for file_name, suite, rule_count, failed_count, html in pages
        ],
        "page string, suite string, rules long, failed_rules long, success boolean, path string, html string",
    )


def _write_unexpected_values(
    warehouse: Warehouse,
    session: ValidationSession,
    runs: list[Validation],
    tables: Mapping[str, DataFrame],
) -> dict[tuple[str, int], list[Row]]:
    """Write all unexpected values and return the most frequent per suite and rule. Passing suites aren't scanned."""
    examples = defaultdict(list)
    if unexpected_dfs := [
        _unexpected(session, run, tables[run.suite]) for run in runs if not run.success
    ]:
        with warehouse.transaction() as transaction:
            stored_df = transaction.append(
                UNEXPECTED_VALUES, union_by_name(*unexpected_dfs)
            )
        keyed_df = stored_df.withColumn("rule", struct("suite", "rule_no"))
        top_values_df = top_n_per_key(
            keyed_df, "rule", [col("rows").desc(), col("value")], EXAMPLES_PER_RULE
        )
        totals_df = keyed_df.groupBy("rule").agg(count("*").alias("all_values"))
        for row in sorted(
            top_values_df.join(totals_df, "rule").collect(), key=lambda row: row.place
        ):
            examples[row.suite, row.rule_no].append(row)
    return examples


def _unexpected(
    session: ValidationSession, run: Validation, df: DataFrame
) -> DataFrame:
    """Return the unexpected values of a suite's failed rules. ``rule_no`` is the rule's index in the suite."""
    failed_rules = {
        index: result.rule
        for index, result in enumerate(run.results)
        if not result.success
    }
    rule_metadata = {
        "rule_no": list(failed_rules),
        "column_name": [rule.column for rule in failed_rules.values()],
        "kind": [rule.kind for rule in failed_rules.values()],
    }
    return get_unexpected_values(df, list(failed_rules.values())).select(
        timestamp_literal(session.started_at).alias("session"),
        lit(run.suite).alias("suite"),
        *(
            get(lit(values), col("rule_no")).alias(name)
            for name, values in rule_metadata.items()
        ),
        "value",
        "rows",
    )


def _render_index_page(session: ValidationSession, runs: list[Validation]) -> str:
    rows = [
        (
            f'<a href="{quote(_suite_file_name(run))}">{escape(run.suite)}</a>',
            _render_status(run.success),
            f"{run.failed_rules} of {len(run.results)}",
            f"{run.validated_at:%Y-%m-%d %H:%M:%S} UTC",
        )
        for run in runs
    ]
    summary_html = (
        f"<p>{sum(run.success for run in runs)} of {len(runs)} suites passed.</p>"
    )
    table_html = _table(("Suite", "Result", "Failed rules", "Validated"), rows)
    return _render_page(
        f"Validation of {session.started_at:%Y-%m-%d %H:%M:%S} UTC",
        summary_html + table_html,
    )


def _render_suite_page(
    run: Validation, examples: Mapping[tuple[str, int], list[Row]]
) -> str:
    rows = [
        (
            escape(result.rule.column),
            escape(result.rule.describe()),
            _render_status(result.success),
            f"{result.unexpected_count:,} of {result.element_count:,}",
            _render_examples(examples.get((run.suite, index), [])),
        )
        for index, result in enumerate(run.results)
    ]
    header_html = f'<p><a href="{_INDEX_FILE}">All suites</a> &middot; {run.validated_at:%Y-%m-%d %H:%M:%S} UTC</p>'
    table_html = _table(
        (
            "Column",
            "Values",
            "Result",
            "Unexpected rows",
            "Commonest unexpected values",
        ),
        rows,
    )
    return _render_page(run.suite, header_html + table_html)


def _render_examples(examples: list[Row]) -> str:
    lines = [f"{_render_value(row.value)} &times; {row.rows:,}" for row in examples]
    if examples and examples[0].all_values > len(examples):
        lines.append(
            f"<i>{len(examples)} of {examples[0].all_values:,} values. All are in {UNEXPECTED_VALUES}.</i>"
        )
    return "<br>".join(lines)


def _suite_file_name(run: Validation) -> str:
    return f"suite_{quote(run.suite, safe='')}.html"


def _render_page(title: str, body: str) -> str:
    head = f'<meta charset="utf-8"><title>{escape(title)}</title><style>{_CSS}</style>'
    content = f"<h1>{escape(title)}</h1>\n{body}"
    return f'<!DOCTYPE html>\n<html lang="en"><head>{head}</head>\n<body>{content}</body></html>\n'


def _table(headers: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    lines = ["".join(f"<th>{header}</th>" for header in headers)]
    lines += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return "<table>\n" + "".join(f"<tr>{line}</tr>\n" for line in lines) + "</table>"


def _render_status(success: bool) -> str:
    status = "passed" if success else "failed"
    return f'<b class="{status}">{status}</b>'


def _render_value(value: str | None) -> str:
    return "<i>null</i>" if value is None else f"<code>{escape(value)}</code>"


def validation_report_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the four built-in suites and publish the results as a timestamped HTML report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    checks = built_in_checks(Bronze.of(spark, data_dir, warehouse_dir))
    tables = {suite.name: df for suite, df in checks.items()}
    return publish_report(warehouse, run_validation_session(warehouse, checks), tables)
