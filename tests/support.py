"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.definitions import load_sql_definition
from tillroll.operators.frames import create_small_df
from tillroll.schemas import INPUT_SCHEMAS

# Ratios and scores are compared with a floating-point tolerance. All other values must match exactly.
RATIO_COLUMNS = {
    "score",
    "lift",
    "confidence",
    "retention",
    "inflation",
    "revenue_share",
    "shift",
}
RESULTS_DOC_PATH = Path(__file__).parents[1] / "docs" / "results.md"


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet file to an input table's directory."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as two Parquet files. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        rows = list(tables.get(table, []))
        for part in range(2):
            append_parquet_file(data_dir, table, rows[part::2])
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [str(dtype) for dtype in actual.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [name for name in actual.column_names if name not in RATIO_COLUMNS]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            is_close = (
                name in RATIO_COLUMNS
                and None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, rel_tol=1e-9)
            )
            assert actual_value == expected_value or is_close, (
                name,
                *(
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual, expected)
                ),
            )


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    assert_tables_equal(
        result_df.toArrow(), run_sql(load_sql_definition(name), data_dir)
    )


def assert_matches_docs(
    name: str, dtypes: list[tuple[str, str]], table: pa.Table
) -> None:
    """Assert that the result matches its documented schema and has no duplicate keys."""
    documented_schema = re.search(
        rf"^\| `{name}` \| (.+) \|$",
        RESULTS_DOC_PATH.read_text(encoding="utf-8"),
        re.MULTILINE,
    )[1]
    assert ", ".join(map(" ".join, dtypes)) == documented_schema.replace("**", "")
    if key_columns := re.findall(r"\*\*(\w+)\*\*", documented_schema):
        assert table.group_by(key_columns).aggregate([]).num_rows == table.num_rows


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a test DataFrame with its rows spread across several partitions."""
    return create_small_df(spark, rows, schema).repartition(4)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
