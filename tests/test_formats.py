"""Tests for which records the file readers accept and reject. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unix_date

from tests.support import create_df, sort_rows, collect_sorted_rows
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.sources import formats
from tillroll.sources.formats import (
    LONG_FILE_BYTES,
    read_csv,
    read_json_columns,
    read_json_lines,
)

REJECTED = object()


def parse_each_line(
    spark, reader, entity: str, lines: list[str], header: str = ""
) -> list:
    """Parse each line as a separate file and return its record, or ``REJECTED``, in input order."""
    files_df = create_df(
        spark,
        [(i, header + line) for i, line in enumerate(lines)],
        "number long, body string",
    )
    rows = sorted(
        reader(files_df, RECORD_SCHEMAS[entity]).collect(), key=lambda row: row.number
    )
    for line, row in zip(lines, rows, strict=True):
        assert row.raw_line == (line if row.reason else None)
    return [
        (
            REJECTED
            if row.reason
            else tuple(row[name] for name in RECORD_SCHEMAS[entity].names)
        )
        for row in rows
    ]


def test_customer_csv_parsing(spark):
    long_name = 'say ""hi"", ' * 20_000
    cases = {
        '1,"Doe, Jane",Peru,j@shop.example': (1, "Doe, Jane", "Peru", "j@shop.example"),
        '"-2",  pad ,"""",""': (-2, "  pad ", '"', None),
        "+007,,,": (7, None, None, None),
        ",\\,a\rb,#": (None, "\\", "a\rb", "#"),
        "9223372036854775807,,,": (2**63 - 1, None, None, None),
        f'3,"{long_name}",,': (3, long_name.replace('""', '"'), None, None),
        "9223372036854775808,,,": REJECTED,
        "1.0,,,": REJECTED,
        " 1,,,": REJECTED,
        "١,,,": REJECTED,
        "1,a,b": REJECTED,
        "1,a,b,c,": REJECTED,
        '1,a,b,"open': REJECTED,
        '1,"open,b,c': REJECTED,
        " ": REJECTED,
    }
    assert parse_each_line(
        spark, read_csv, "customers", list(cases), "header\n"
    ) == list(cases.values())


def test_price_parsing(spark):
    cases = {"1.005": 1.005, "-3": -3.0, "+.5": 0.5, "5.": 5.0, "1E-3": 0.001, "": None}
    cases |= dict.fromkeys(
        ("NaN", "Infinity", "1e999", "$5", "5d", "0x10", " 5", "1e", "."), REJECTED
    )
    records = parse_each_line(
        spark, read_csv, "products", [f"1,a,b,{price}" for price in cases], "header\n"
    )
    assert [record if record is REJECTED else record[3] for record in records] == list(
        cases.values()
    )


def test_sale_date_parsing_is_time_zone_independent(as_if_large):
    cases = {
        "1759276800000": date(2025, 10, 1),
        '"1759276799999"': date(2025, 9, 30),
        "-1": date(1969, 12, 31),
        "-62135596800000": date(1, 1, 1),
        "253402300799999": date(9999, 12, 31),
        '"2024-02-29"': date(2024, 2, 29),
        "null": None,
    }
    out_of_range = (
        "-62135596800001",
        "253402300800000",
        '"2025-02-29"',
        '"0000-01-01"',
        "9223372036854775807",
    )
    malformed = (
        '"2025-1-1"',
        '"2025-10-01T00:00"',
        '""',
        "1.5e12",
        "1759276800000.0",
        "true",
        "{}",
    )
    cases |= dict.fromkeys(out_of_range + malformed, REJECTED)
    records = parse_each_line(
        as_if_large,
        read_json_lines,
        "sales",
        [f'{{"sale_date":{value}}}' for value in cases],
    )
    assert [record if record is REJECTED else record[4] for record in records] == list(
        cases.values()
    )


def test_sale_json_parsing(spark):
    null_record = (None,) * 5
    cases = {
        '{"quantity":-2,"sale_id":4000000000,"x":{"quantity":"a"}}': (
            4_000_000_000,
            None,
            None,
            -2,
            None,
        ),
        " {} ": null_record,
        '{"SALE_ID":1,"error":"none","closed":false}': null_record,
    }
    wrong_types = (
        '{"quantity":"2"}',
        '{"quantity":2.0}',
        '{"quantity":2e0}',
        '{"quantity":[2]}',
        '{"quantity":""}',
    )
    malformed = (
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        "[{}]",
        "null",
        "7",
        " ",
        "{'sale_id':1}",
        '{"sale_id":01}',
        "{",
    )
    cases |= dict.fromkeys(wrong_types + malformed, REJECTED)
    assert parse_each_line(spark, read_json_lines, "sales", list(cases)) == list(
        cases.values()
    )


def test_rejects_json_that_escapes_the_wrapper_array(spark):
    suffixes = (
        '],"x":[1',
        '],"closed":true} junk',
        "]}",
        ',{}],"x":[{}',
        '],"objects":[{}',
        '],"error":null,"x":[1',
    )
    lines = ['{"sale_id":1}' + suffix for suffix in suffixes]
    assert parse_each_line(spark, read_json_lines, "sales", lines) == [REJECTED] * len(
        lines
    )
    documents = ['{"sale_id":{"0":1}}' + suffix for suffix in suffixes]
    assert parse_each_line(spark, read_json_columns, "sales", documents) == [
        REJECTED
    ] * len(lines)


def test_columnar_json_loads_extreme_dates_and_reports_overflow(spark):
    body = json.dumps(
        {
            "sale_date": {
                "far": 300_000_000_000_000,
                "early": -(10**17) - 1,
                "none": -(2**63),
            }
        }
    )
    records_df = read_json_columns(
        create_df(spark, [(body,)], "body string"), RECORD_SCHEMAS["sales"]
    )
    assert collect_sorted_rows(
        records_df.select("row_label", unix_date("sale_date"), "reason", "raw_line")
    ) == [
        ("early", (-(10**17) - 1) // 86_400_000, None, None),
        ("far", 3_472_222, None, None),
        ("none", None, None, None),
        ("none", None, "sale_date lies beyond all dates", str(-(2**63))),
    ]


def test_large_columnar_json_is_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    columns = {
        "sale_id": dict(enumerate(range(2000))),
        "quantity": {label: None for label in range(1500, 2400)},
    }
    bodies = [
        (json.dumps(columns),),
        (json.dumps(columns)[:-1],),
        ('{"quantity":{"a":1,"a":2}}',),
        ('{"other":{}}',),
    ]
    expected = collect_sorted_rows(
        read_json_columns(
            create_df(spark, bodies, "body string"), RECORD_SCHEMAS["sales"]
        )
    )
    monkeypatch.setattr(formats, "LONG_FILE_BYTES", 10)
    distributed_df = read_json_columns(
        create_df(as_if_large, bodies, "body string"), RECORD_SCHEMAS["sales"]
    )
    assert collect_sorted_rows(distributed_df) == expected and len(expected) == 2402
    assert (
        max(
            count
            for _, count in distributed_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 800
    )


def test_csv_reader_skips_only_the_first_line(spark):
    bodies = (
        "\ncustomer_id,name,country,email\r\n\r\n1,a,b,c\r\n1,a,b,c",
        "",
        "2,a,b,c",
    )
    files_df = create_df(spark, zip(bodies), "body string")
    records_df = read_csv(files_df, RECORD_SCHEMAS["customers"]).select(
        "customer_id", "email", "raw_line"
    )
    assert collect_sorted_rows(records_df) == [
        (None, "email", "customer_id,name,country,email"),
        (1, "c", None),
        (1, "c", None),
    ]


def test_large_csv_is_distributed_across_partitions(as_if_large):
    line = f"1,{'long ' * 200},Peru,a@shop.example\n"
    line_count = LONG_FILE_BYTES // len(line) + 1
    files_df = create_df(
        as_if_large,
        [("header\n" + line * line_count + "bad",), ("header\n" + line,)],
        "body string",
    )
    records_df = read_csv(files_df, RECORD_SCHEMAS["customers"])
    partition_counts = (
        records_df.groupBy(spark_partition_id())
        .agg(F.count("name"), F.count("raw_line"))
        .collect()
    )
    _, accepted, rejected = zip(*partition_counts, strict=True)
    assert (sum(accepted), sum(rejected)) == (line_count + 1, 1) and max(
        accepted
    ) < line_count / 3


def test_columnar_json_groups_by_row_label_and_rejects_whole_invalid_documents(spark):
    valid_doc = {
        "sale_id": {"0": 7, "b": 8},
        "quantity": {"b": 2, "0": None, "c": 3},
        "sale_date": {"c": 0},
        "other": "x",
    }
    invalid_json = json.dumps(valid_doc | {"product_id": {"0": "text"}})
    records_df = read_json_columns(
        create_df(
            spark, [(json.dumps(valid_doc),), (invalid_json,), ("{}",)], "body string"
        ),
        RECORD_SCHEMAS["sales"],
    )
    assert collect_sorted_rows(
        records_df.select("row_label", "sale_id", "quantity", "sale_date", "raw_line")
    ) == [
        (None, None, None, None, invalid_json),
        ("0", 7, None, None, None),
        ("b", 8, 2, None, None),
        ("c", None, 3, date(1970, 1, 1), None),
    ]


_TEXT_STRATEGY = st.text(st.sampled_from('",\\ \tax#é𝒳'), max_size=8)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            _TEXT_STRATEGY,
            _TEXT_STRATEGY,
            _TEXT_STRATEGY,
        ),
        min_size=30,
    ),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows([("header",), *records])
    parsed_df = read_csv(
        create_df(spark, [(buffer.getvalue(),)], "body string"),
        RECORD_SCHEMAS["customers"],
    )
    expected = [
        (customer_id, *(field or None for field in fields), None, None)
        for customer_id, *fields in records
    ]
    assert collect_sorted_rows(parsed_df) == sort_rows(expected)
