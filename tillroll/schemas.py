"""Explicit schemas for all warehouse inputs. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampNTZType()


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Record schemas of the delivered files, with columns in file order.
RECORD_SCHEMAS = {
    "customers": _columns(customer_id=LONG, name=TEXT, country=TEXT, email=TEXT),
    "products": _columns(product_id=LONG, name=TEXT, category=TEXT, price=DOUBLE),
    "sales": _columns(
        sale_id=LONG, customer_id=LONG, product_id=LONG, quantity=LONG, sale_date=DATE
    ),
}
ENTITIES = tuple(RECORD_SCHEMAS)
SALE_COLUMNS = tuple(RECORD_SCHEMAS["sales"].names)

# Lineage columns added to every bronze record: the source file and the load timestamp in UTC.
LINEAGE_SCHEMA = _columns(source_file=TEXT, loaded_at=INSTANT)
BRONZE_SCHEMAS = {
    entity: StructType(schema.fields + LINEAGE_SCHEMA.fields)
    for entity, schema in RECORD_SCHEMAS.items()
}

INPUT_SCHEMAS = {
    "raw_customers": BRONZE_SCHEMAS["customers"],
    "raw_products": BRONZE_SCHEMAS["products"],
    "raw_sales": BRONZE_SCHEMAS["sales"],
    "landing_files": _columns(
        delivery_id=LONG, file_name=TEXT, arrived_at=INSTANT, body=TEXT
    ),
    "archive_files": _columns(file_name=TEXT, body=TEXT),
    "suite_rules": _columns(
        rule_id=LONG,
        suite=TEXT,
        table_name=TEXT,
        column_name=TEXT,
        kind=TEXT,
        min_value=DOUBLE,
        max_value=DOUBLE,
        regex=TEXT,
        value_set=ArrayType(TEXT),
    ),
}
