"""Tests for the CSV header audit. All malformed files are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import create_df, collect_sorted_rows
from tillroll.audits.headers import validate_headers
from tillroll.schemas import INPUT_SCHEMAS

HEADER = "product_id,name,category,price"
EARLY = datetime(2025, 10, 1)
LATE = datetime(2025, 10, 2)


def test_classifies_header_lines(session):
    cases = {
        f"{HEADER}\n1,a,b,2\r\n": (HEADER, "as_declared"),
        f"\ufeff{HEADER}\r\n1,a,b,2\n": (HEADER, "as_declared"),
        '"Product_ID", name,CATEGORY,price': (
            '"Product_ID", name,CATEGORY,price',
            "as_declared",
        ),
        "product_id,category,name,price\n": (
            "product_id,category,name,price",
            "reordered",
        ),
        '\ufeff1,"a, b",,2.5\r\n2,a,b,3': ('1,"a, b",,2.5', "lost_record"),
        "1,a,b,free\n": ("1,a,b,free", "unknown"),
        f"{HEADER},colour\n": (f"{HEADER},colour", "unknown"),
        '"open\n': ('"open', "unknown"),
        f"\r\n{HEADER}": ("", "empty"),
        "": ("", "empty"),
    }
    files = [(i, f"products_{i:02d}.csv", EARLY, body) for i, body in enumerate(cases)]
    audit_rows = collect_sorted_rows(
        validate_headers(create_df(session, files, INPUT_SCHEMAS["landing_files"]))
    )
    assert [row[2:] for row in audit_rows] == list(cases.values())


def test_validates_only_loaded_csv_deliveries(spark):
    files = [
        (1, "customers.csv", LATE, "customer_id,name,country,email"),
        (3, "customers.csv", EARLY, ""),
        (2, "customers.csv", EARLY, "1,a,b,c"),
        (4, "sales.json", EARLY, "{}"),
        (5, "notes.txt", EARLY, HEADER),
    ]
    audit_df = validate_headers(create_df(spark, files, INPUT_SCHEMAS["landing_files"]))
    assert collect_sorted_rows(audit_df) == [
        ("customers.csv", "customers", "1,a,b,c", "lost_record")
    ]
