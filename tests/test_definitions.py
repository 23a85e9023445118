"""Check each job against its reference SQL definition on the sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_matches_docs,
    assert_tables_equal,
    get_query_plan,
    run_sql,
    get_test_data_dir,
)
from tillroll.definitions import has_sql_definition, load_sql_definition
from tillroll.jobs import JOBS


@pytest.fixture(scope="module")
def shops(spark, as_if_large, odd_dir, empty_dir) -> dict[str, tuple]:
    return {
        "sample": (spark, get_test_data_dir("sf0.001")),
        "odd": (as_if_large, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(request, shops) -> dict[tuple[str, str], Future]:
    """Run the selected cases in a thread pool, since a single small job would leave most cores idle."""

    def run_job(shop: str, name: str) -> tuple[DataFrame, pa.Table]:
        result_df = JOBS[name](*shops[shop])
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["shop"], case["name"]): pool.submit(run_job, case["shop"], case["name"])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_job(outcomes, shops, shop, name):
    result_df, arrow_table = outcomes[shop, name].result()
    assert_matches_docs(name, result_df.dtypes, arrow_table)
    plan = get_query_plan(result_df)
    assert "Physical Plan" in plan
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
    if has_sql_definition(name):
        assert_tables_equal(
            arrow_table, run_sql(load_sql_definition(name), shops[shop][1])
        )
    if shop != "empty":
        assert arrow_table.num_rows > 0
