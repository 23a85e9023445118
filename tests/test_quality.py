"""Tests for data quality rules, validation sessions and reports."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.support import create_df, collect_sorted_rows
from tillroll.operators.weighted import WEIGHT_COLUMN
from tillroll.quality.registered import RULES_PER_SCAN, run_registered_rules
from tillroll.quality.report import (
    UNEXPECTED_VALUES,
    publish_report,
    validation_report_pages,
)
from tillroll.quality.rules import Between, InSet, NotNull, Suite, Unique
from tillroll.quality.session import (
    RULE_RESULTS,
    VALIDATIONS,
    ValidationSession,
    validation_summary,
)
from tillroll.quality.suites import SALES_SILVER
from tillroll.quality.validation import get_unexpected_values, validate
from tillroll.schemas import INPUT_SCHEMAS


def test_bounds_are_inclusive_and_nulls_fail_only_not_null(spark):
    rows = [(1, "a"), (1, None), (100, "A"), (101, "a"), (None, "a"), (None, "a")]
    df = create_df(spark, rows, "n long, text string")
    rules = (
        Between("n", 1, 100),
        Between("n", max_value=99.5),
        Unique("n"),
        NotNull("n"),
        InSet("text", ("a",)),
    )
    counts_df = validate(df, Suite("s", rules)).select(
        "kind", "element_count", "unexpected_count"
    )
    expected = [
        ("between", 6, 1),
        ("between", 6, 2),
        ("in_set", 6, 1),
        ("not_null", 6, 2),
        ("unique", 6, 2),
    ]
    assert collect_sorted_rows(counts_df) == expected


def test_weighted_rows_validate_like_repeated_rows(spark):
    rows = [(1, 1), (2, 3), (None, 2), (200, 4), (200, 1)]
    weighted_df = create_df(spark, rows, f"n long, {WEIGHT_COLUMN} long")
    repeated_df = create_df(
        spark, [(value,) for value, weight in rows for _ in range(weight)], "n long"
    )
    suite = Suite("s", (Between("n", 1, 100), Unique("n"), NotNull("n")))
    assert collect_sorted_rows(validate(weighted_df, suite)) == collect_sorted_rows(
        validate(repeated_df, suite)
    )
    actual_df, expected_df = (
        get_unexpected_values(df, suite.rules) for df in (weighted_df, repeated_df)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_large_ids_are_not_compared_as_doubles(spark):
    ids_df = create_df(spark, [(2**60,), (2**60 + 1,)], "id long")
    assert (
        validate(ids_df, Suite("s", (Between("id", max_value=float(2**60)),)))
        .first()
        .unexpected_count
        == 1
    )


def test_validate_rejects_rule_incompatible_with_column_type(spark):
    with pytest.raises(ValueError, match="don't fit"):
        validate(spark.range(1), Suite("s", (InSet("id", ("1",)),)))


def test_session_reuses_suites_by_name_and_counts_every_validation(spark):
    schema = "sale_id long, customer_id long, product_id long, quantity long, total_amount double"
    sales_df = create_df(spark, [(1, 2, 3, 4, 5.5)], schema)
    session = ValidationSession(spark)
    session.register("sales", *SALES_SILVER.rules[:4])
    assert session.register("sales", *SALES_SILVER.rules).rules == SALES_SILVER.rules
    session.validate({"sales": sales_df})
    session.validate({"sales": sales_df.replace(4, 0)})
    assert collect_sorted_rows(session.summary()) == [
        ("sales", 6, 0, True, 2, 1, 1),
        ("sales", 6, 1, False, 2, 1, 1),
    ]


def test_each_session_appends_to_validation_history(spark, warehouse, odd_dir):
    for _ in range(2):
        validation_summary(spark, odd_dir, warehouse.root)
    validations = warehouse.read(VALIDATIONS).collect()
    assert len(validations) == 8 and len({row.session for row in validations}) == 2
    assert all(row.validated_at >= row.session for row in validations)
    assert warehouse.read(RULE_RESULTS).count() == 28


def test_report_index_links_to_every_suite_page(spark, warehouse, odd_dir):
    pages = {
        row.page: row
        for row in validation_report_pages(spark, odd_dir, warehouse.root).collect()
    }
    report_dir = Path(urlparse(pages["index.html"].path).path).parent
    assert re.fullmatch(r"validation_\d{8}_\d{6}_\d+", report_dir.name)
    assert {name: page.html for name, page in pages.items()} == {
        path.name: path.read_text(encoding="utf-8")
        for path in report_dir.glob("*.html")
    }
    links = re.findall(r'href="(.+?)"', pages["index.html"].html)
    assert {unquote(link) for link in links} == set(pages) - {"index.html"} and len(
        links
    ) == 4
    assert "<code>Toys, Games</code>" in pages["suite_products_bronze.html"].html


def test_report_escapes_values_and_suite_names(spark, warehouse):
    # Synthetic payloads simulate HTML injection and path traversal.
    tables = {
        "../<b>": create_df(
            spark, [("<script>",), ("<script>",), ("once",)], "text string"
        )
    }
    session = ValidationSession(spark)
    session.register("../<b>", Unique("text"))
    session.validate(tables)
    page = publish_report(warehouse, session, tables).where("suite IS NOT NULL").first()
    assert (
        "<code>&lt;script&gt;</code> &times; 2" in page.html and "once" not in page.html
    )
    assert "/" not in page.page and "../<b>" not in page.html


def test_report_shows_five_unexpected_values_and_persists_all(spark, warehouse):
    tables = {"ids": spark.range(1200).union(spark.range(700, 701))}
    session = ValidationSession(spark)
    session.register("ids", NotNull("id"), Between("id", max_value=99))
    session.validate(tables)
    html = (
        publish_report(warehouse, session, tables)
        .where("suite IS NOT NULL")
        .first()
        .html
    )
    assert (
        "<td><code>700</code> &times; 2" in html
        and f"5 of 1,100 values. All are in {UNEXPECTED_VALUES}" in html
    )
    stored_df = warehouse.read(UNEXPECTED_VALUES).selectExpr(
        "rule_no", "kind", "int(value)"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, "between", value) for value in range(100, 1200)
    ]


def run_quality_rules(spark, *rules: tuple) -> list[tuple]:
    """Run rules given as (suite, table, column, kind, *args) tuples against a five-row test table."""
    df = create_df(
        spark,
        [(1, "a"), (1, "ab"), (7, None), (150, "B"), (None, "a")],
        "n long, text string",
    )
    rule_rows = [
        (rule_id, *rule, *[None] * (8 - len(rule)))
        for rule_id, rule in enumerate(rules)
    ]
    results_df = run_registered_rules(
        create_df(spark, rule_rows, INPUT_SCHEMAS["suite_rules"]), {"t": df}
    )
    return [row[2:] for row in collect_sorted_rows(results_df)]


def test_registered_rules_match_hand_computed_results(session):
    cases = [
        (("passes", "t", "n", "between", 1.0), (5, 0, True, True)),
        (("fails", "t", "n", "between", 1.0), (5, 0, True, False)),
        (("fails", "t", "n", "unique"), (5, 2, False, False)),
        (("fails", "t", "text", "not_null"), (5, 1, False, False)),
        (("fails", "t", "text", "match_regex", None, None, "b"), (5, 3, False, False)),
        (
            ("fails", "t", "text", "in_set", None, None, None, ["a", None]),
            (5, 2, False, False),
        ),
        (
            ("invalid", "t", "text", "match_regex", None, None, "("),
            (None, None, False, False),
        ),
        (("invalid", "t", "text", "between", 1.0), (None, None, False, False)),
        (("invalid", "T", "n", "unique"), (None, None, False, False)),
    ]
    assert run_quality_rules(session, *(rule for rule, _ in cases)) == [
        expected for _, expected in cases
    ]


def test_all_registered_rules_run_when_count_exceeds_scan_limit(spark):
    bounds = [i % (2 * RULES_PER_SCAN) for i in range(10_001)]
    results = run_quality_rules(
        spark, *(("many", "t", "n", "between", None, float(bound)) for bound in bounds)
    )
    assert [row[1] for row in results] == [
        sum(value > bound for value in (1, 1, 7, 150)) for bound in bounds
    ]
