"""Audit CSV header lines, which the loader skips without validation.

A file with no header loses its first record, and a file with reordered columns loads values into the wrong
columns. Neither produces a rejected line, so this report is the only way to detect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tillroll.functions.parsing import split_csv_fields, unquote_csv_field, first_line
from tillroll.operators.frames import union_by_name
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.sources.deliveries import route_by_entity
from tillroll.sources.formats import read_csv
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize

CSV_ENTITIES = ("customers", "products")


def validate_headers(deliveries: DataFrame) -> DataFrame:
    """Return one ``finding`` for the loaded delivery of each CSV file. Only first lines are shuffled, not bodies.

    Findings are ``as_declared`` (matches the schema, ignoring case), ``reordered`` (same columns, different order),
    ``lost_record`` (parses as a valid record), ``empty`` (no text) or ``unknown`` (anything else).
    """
    delivery = struct(
        "arrived_at", "delivery_id", first_line("body").alias("first_line")
    )
    by_file = (
        route_by_entity(deliveries)
        .where(col("entity").isin(*CSV_ENTITIES))
        .groupBy("file_name", "entity")
    )
    headers = materialize(
        by_file.agg(F.min(delivery)["first_line"].alias("first_line")), "headers"
    )
    empty = headers.where(col("first_line") == "").withColumn("finding", lit("empty"))
    return union_by_name(
        empty,
        *(
            _validate_entity_headers(headers.where(col("entity") == entity), entity)
            for entity in CSV_ENTITIES
        ),
    )


def _validate_entity_headers(headers: DataFrame, entity: str) -> DataFrame:
    expected_columns = RECORD_SCHEMAS[entity].names
    actual_columns = transform(
        split_csv_fields(col("first_line")),
        lambda field: lower(trim(unquote_csv_field(field))),
    )
    finding = (
        when(actual_columns == lit(expected_columns), "as_declared")
        .when(sort_array(actual_columns) == lit(sorted(expected_columns)), "reordered")
        .when(col("reason").isNull(), "lost_record")
        .otherwise("unknown")
    )
    parsed = read_csv(
        headers.withColumn("body", col("first_line")),
        RECORD_SCHEMAS[entity],
        header_lines=0,
    )
    return parsed.select(*headers.columns, finding.alias("finding"))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the skipped first line of every loaded CSV file to detect lost records and reordered columns."""
    return validate_headers(read_table(spark, data_dir, "landing_files"))
