"""A small synthetic retail dataset covering edge cases and malformed input.

Values are sampled from short lists, so IDs, timestamps and files collide often and exercise every tie-breaker.
Sales are skewed: a third belong to one customer, and a third to one product.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

NAMES = (
    "ana lee",
    "  ANA LEE ",
    "Ana Le",
    "Ana  Lee",
    "Anna Lee",
    "Ána Lee",
    "o'KEL-ra dux",
    "tab\tname",
    "nb sp",
    "Жанна Ли",
    "柊 澪",
    "𝒳 wide",
    "𝒳 wid",
    "Lee, Jr.",
    'the "boss"',
    "two\nlines",
    "",
    "   ",
    None,
    "long " * 300,
)
COUNTRIES = (
    "Peru",
    " peru ",
    "PERU",
    "Peru",
    "Côte d'Or",
    "Korea, Republic of",
    "",
    "  ",
    None,
)
CATEGORIES = (
    "Books",
    "books ",
    "HOME",
    "Home",
    "Sports",
    "Clothing",
    "Electronics",
    "Toys, Games",
    "",
    None,
)
PRICES = (
    0.004,
    0.005,
    1.005,
    2.675,
    19.99,
    19.99,
    19.994,
    250.0,
    10_000.0,
    10_000.01,
    123_456.789,
    0.0,
    -3.5,
    None,
)
QUANTITIES = (1, 1, 2, 3, 5, 0, -2, 100, 101, None)
BAD_EMAILS = ("", " ", "n/a", "a@b", "é@shop.example", "line@shop.example\n", None)
# Timestamps near month ends, merge job cutoffs, and daylight saving time transitions.
LOAD_TIMES = (
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 13, 2, 30),
    datetime(2024, 3, 13, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 1, 30, 1, 500_000),
    datetime(2024, 12, 31, 12),
    datetime(2025, 6, 2),
    datetime(2025, 6, 16),
    datetime(2025, 6, 15, 23, 59, 59),
    datetime(2025, 8, 31, 23, 59, 59, 999_999),
    datetime(2025, 9, 1),
    datetime(2025, 9, 29, 8),
    datetime(2025, 9, 30),
    datetime(2025, 9, 30, 22),
)
SALE_DATES = (
    None,
    date(1970, 1, 1),
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 30),
    date(2024, 4, 30),
    date(2024, 6, 3),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 5, 5),
    date(2025, 6, 2),
    date(2025, 6, 8),
    date(2025, 6, 29),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 8, 31),
    date(2025, 9, 1),
    date(2025, 9, 28),
    date(2025, 9, 30),
    date(2025, 10, 1),
    date(2026, 1, 1),
)
MAX_LONG_ID = 2**63 - 1

CUSTOMER_LINES = (
    '41,"Doe, Jane",Peru,jane@shop.example',
    '"42","say ""hi""",,hi@shop.example',
    "+3,  pad ,Peru,pad@shop.example",
    ',No Id,Peru,""',
    "abc,Bad,Peru,b@shop.example",
    "3,Short,Peru",
    "4,Long,Peru,l@shop.example,extra",
    '5,"open,Peru,o@shop.example',
    " 6,Blank,Peru,b@shop.example",
    "9223372036854775808,Big,Peru,b@shop.example",
    "",
    "   ",
    "customer_id,name,country,email",
    "7;semi;Peru;s@shop.example",
    "1,Guest Two,Chile,g@shop.example",
)
PRODUCT_LINES = (
    "1,new lamp,Home,12.5",
    "2,pen,Books,1e2",
    "31,cap,Clothing,.5",
    '"3","tv, 40""",Electronics,"-1"',
    "4,free,Home,",
    "5,nan,Home,NaN",
    "6,inf,Home,1e999",
    "7,cash,Home,$3",
    "8,suffix,Home,1d",
    "9,tiny,Home,0.004",
    "10,x,Home",
)
SALE_LINES = (
    '{"sale_id":900,"customer_id":41,"product_id":1,"quantity":2,"sale_date":1759276800000}',
    '{"sale_date":"2025-10-01","quantity":1,"product_id":31,"customer_id":1,"sale_id":901,"note":{"sale_id":"x"}}',
    '{"sale_id":902,"customer_id":2,"product_id":2,"sale_date":"-1"}',
    ' {"sale_id" : 903} ',
    "{}",
    '{"sale_id":904,"customer_id":null,"Quantity":"x"}',
    '{"sale_id":"905"}',
    '{"quantity":1.0}',
    '{"quantity":true}',
    '{"sale_date":"2025-02-30"}',
    '{"sale_date":"2025-1-1"}',
    '{"sale_date":253402300800000}',
    '{"sale_id":906',
    '{"sale_id":907} x',
    '{"sale_id":908}{"sale_id":909}',
    '[{"sale_id":910}]',
    "null",
    "  ",
    "",
    "1,2,3,4,5",
)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    rows_by_table = {
        "raw_customers": _add_duplicates(
            rng, [_random_customer(rng) for _ in range(150)]
        ),
        "raw_products": _add_duplicates(rng, [_random_product(rng) for _ in range(90)]),
        "raw_sales": _add_duplicates(rng, [_random_sale(rng) for _ in range(900)]),
        "landing_files": _make_landing_files(rng),
        "archive_files": _make_archive_files(),
        "suite_rules": _make_quality_rules(),
    }
    return {
        table: rows + _make_correction_rows().get(table, [])
        for table, rows in rows_by_table.items()
    }


def _make_correction_rows() -> dict[str, list[tuple]]:
    """Return rows for a bad daily load to roll back and for two long-inactive customers."""
    bad_load = ("files_2025-02-14", LOAD_TIMES[8])
    old_load = ("old_files", LOAD_TIMES[1])
    return {
        "raw_customers": [
            (2, "Wrong Name", None, "wrong@shop.example", *bad_load),
            *(
                (50, name, "Peru", email, *old_load)
                for name in ("Ida", "Ida B", None)
                for email in ("i@b.example", None)
            ),
            (51, "Never Bought", "", "", *old_load),
        ],
        "raw_products": [
            (50, None, "Bad Day", 5.0, *bad_load),
            (2, "Wrong Price", "Home", 7.0, *bad_load),
        ],
        "raw_sales": [
            (700, 2, 50, None, date(2025, 6, 2), *bad_load),
            (701, 1, 1, 3, date(2025, 6, 2), *bad_load),
            (702, 50, 1, 2, date(2024, 2, 29), *old_load),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_lineage(rng: random.Random, entity: str) -> tuple:
    return f"{entity}_{rng.choice('abBé')}", rng.choice(LOAD_TIMES)


def _random_customer(rng: random.Random) -> tuple:
    user_number = rng.randrange(90)
    email = rng.choice(
        [
            f"u{user_number}@shop.example",
            f" U{user_number}@Shop.Example ",
            rng.choice(BAD_EMAILS),
        ]
    )
    customer_id = rng.choice([None, 1, -5, MAX_LONG_ID, *range(1, 41)])
    return (
        customer_id,
        rng.choice(NAMES),
        rng.choice(COUNTRIES),
        email,
        *_random_lineage(rng, "customers"),
    )


def _random_product(rng: random.Random) -> tuple:
    product_id = rng.choice([None, 1, -5, MAX_LONG_ID, *range(1, 31)])
    return (
        product_id,
        rng.choice(NAMES),
        rng.choice(CATEGORIES),
        rng.choice(PRICES),
        *_random_lineage(rng, "products"),
    )


def _random_sale(rng: random.Random) -> tuple:
    def random_foreign_key(max_known_id: int) -> int | None:
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([None, -5, MAX_LONG_ID, *range(1, max_known_id + 4)])
        )

    sale_id = rng.choice([None] * 20 + [MAX_LONG_ID, MAX_LONG_ID - 1, *range(600)])
    return (
        sale_id,
        random_foreign_key(40),
        random_foreign_key(26),
        rng.choice(QUANTITIES),
        rng.choice(SALE_DATES),
        *_random_lineage(rng, "sales"),
    )


def _make_landing_files(rng: random.Random) -> list[tuple]:
    line_factories = {
        "customers": lambda: [
            "﻿customer_id,name,country,email",
            *rng.sample(CUSTOMER_LINES, 12),
        ],
        "products": lambda: [
            "1,first line is lost,Home,5",
            *rng.sample(PRODUCT_LINES, 9),
        ],
        "sales": lambda: rng.sample(SALE_LINES, 16),
    }
    file_names = {
        "customers": (
            "customers_2025-10-01.csv",
            "sales_by_customers_2025-10-01.csv",
            "customers 2025-10-02 é.csv",
        ),
        "products": ("products_2025-10-01.csv", "presales_products_2025-10-03.csv"),
        "sales": (
            "sales_2025-10-01.json",
            "presales_2025-10-01",
            "sales_latest.json",
            "Sales_2025-10-01.json",
        ),
    }
    files = [
        (
            name,
            rng.choice(["\n", "\r\n"]).join(line_factories[entity]())
            + rng.choice(["", "\n"]),
        )
        for entity in file_names
        for name in file_names[entity] * 3
    ]
    files += [
        ("customers_empty_2025-10-01.csv", ""),
        ("products_header.csv", "product_id"),
        ("notes.txt", "hello"),
    ]
    rng.shuffle(files)
    return [
        (
            file_id,
            name,
            datetime(2025, 10, 1, 12) + timedelta(hours=rng.choice([0, 0, 12, 40])),
            body,
        )
        for file_id, (name, body) in enumerate(files)
    ]


def _make_archive_files() -> list[tuple]:
    lines = (
        "1,2,3,4,2023-05-08",
        '"2",,"",-1,1683504000000',
        ",,,,",
        "3,2,3,4",
        "4,2,3,x,2023-05-08",
        '5,"2,3,4,',
        "",
    )
    columns = {
        "sale_id": {"0": 71, "1": 95, "x y": None},
        "quantity": {"1": 2, "0": 1, "7": 3},
        "extra": [1.5],
    }
    dates = {"0": -1, "1": 1683504000000}
    return [
        (
            "sales_a.csv",
            "\r\n".join(("header", *lines, "6,2,3,4,2023-02-29", lines[0])),
        ),
        ("sales_b.CSV", "header\n1,2,3,4,2023-05-08"),
        ("sales_empty.csv", ""),
        (
            "sales_c.json",
            json.dumps(columns | {"sale_date": dates, "product_id": None}, indent=1),
        ),
        ("sales_text.json", json.dumps(columns | {"customer_id": {"0": "8"}})),
        ("sales_fraction.json", json.dumps(columns | {"customer_id": {"0": 8.0}})),
        ("sales_list.json", json.dumps(columns | {"customer_id": [8]})),
        ("sales_cut.json", json.dumps(columns)[:-9]),
        ("sales_twice.json", json.dumps(columns) * 2),
        ("sales_none.json", "{}"),
        ("sales_blank.json", ""),
    ]


def _make_quality_rules() -> list[tuple]:
    def make_rule(
        suite: str,
        table: str,
        column: str,
        kind: str,
        min_value=None,
        max_value=None,
        regex=None,
        values=None,
    ) -> tuple:
        return suite, table, column, kind, min_value, max_value, regex, values

    rules = [
        make_rule("passing", "raw_sales", "loaded_at", "not_null"),
        make_rule("passing", "raw_sales", "quantity", "between"),
        make_rule("passing", "raw_customers", "name", "match_regex", regex=""),
        make_rule("keys", "raw_sales", "sale_id", "unique"),
        make_rule("keys", "raw_sales", "sale_id", "unique"),
        make_rule("keys", "raw_sales", "sale_date", "unique"),
        make_rule("keys", "raw_products", "price", "unique"),
        make_rule("values", "raw_products", "price", "between", 0.005, 10_000.0),
        make_rule("values", "raw_sales", "quantity", "between", max_value=2.5),
        make_rule("values", "raw_customers", "email", "match_regex", regex="@[a-z]"),
        make_rule(
            "values", "raw_products", "category", "in_set", values=["Books", None, ""]
        ),
        make_rule("values", "raw_products", "category", "in_set", values=[]),
        make_rule("invalid", "raw_refunds", "sale_id", "not_null"),
        make_rule("invalid", "raw_sales", "SALE_ID", "not_null"),
        make_rule("invalid", "raw_sales", "sale_id", "increasing"),
        make_rule("invalid", "raw_sales", "sale_date", "between", 0.0),
        make_rule("invalid", "raw_sales", "sale_id", "match_regex", regex="1"),
        make_rule("invalid", "raw_customers", "name", "match_regex"),
        make_rule("invalid", "raw_customers", "name", "match_regex", regex="(unclosed"),
        make_rule("invalid", "raw_customers", "name", "in_set"),
    ]
    return [(rule_id, *row) for rule_id, row in enumerate(rules)]
