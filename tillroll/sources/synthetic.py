"""Generate a day of synthetic customers, products and sales for demos and load tests of any size.

Every value is derived from a hash of the row id, the column, the run date and a seed, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    date_sub,
    floor,
    format_string,
    get,
    initcap,
    lit,
    pmod,
    sort_array,
    struct,
    to_csv,
    xxhash64,
)

from tillroll.defaults import CATEGORIES
from tillroll.functions.dates import timestamp_literal
from tillroll.operators.frames import union_by_name
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.sources.exports import CSV_DIALECT
from tillroll.sources.formats import json_line

_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)
_COUNTRIES = (
    "Argentina",
    "Canada",
    "Egypt",
    "France",
    "India",
    "Japan",
    "Kenya",
    "Korea, Republic of",
    "Norway",
    "Peru",
)
_MAIL_DOMAINS = ("example.com", "example.net", "example.org")
# Prices range from 10.00 to 1000.00, and sale quantities from 1 to 5.
_LEAST_CENTS = 1_000
_MOST_CENTS = 100_000
_MOST_UNITS = 5


@dataclass(frozen=True)
class SyntheticDay:
    """Synthetic records for one day. Ids restart at 1 daily, so each new day creates a new version of every id."""

    run_date: date
    customers: int = 100
    products: int = 50
    sales: int = 1000
    categories: Sequence[str] = CATEGORIES
    seed: int = 0

    def customer_rows(self, spark: SparkSession) -> DataFrame:
        given_name = self._word("given name", 2)
        family_name = self._word("family name", 3)
        return spark.range(1, self.customers + 1).select(
            col("id").alias("customer_id"),
            initcap(concat_ws(" ", given_name, family_name)).alias("name"),
            self._one_of("country", _COUNTRIES).alias("country"),
            format_string(
                "%s.%s@%s",
                given_name,
                family_name,
                self._one_of("domain", _MAIL_DOMAINS),
            ).alias("email"),
        )

    def product_rows(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, self.products + 1).select(
            col("id").alias("product_id"),
            self._word("product name", 3).alias("name"),
            self._one_of("category", self.categories).alias("category"),
            (self._between("price", _LEAST_CENTS, _MOST_CENTS) / 100).alias("price"),
        )

    def sale_rows(self, spark: SparkSession) -> DataFrame:
        """Generate sales that reference this day's customers and products, dated from 1 January to the run date."""
        days_back = self._between("sale date", 0, self.run_date.timetuple().tm_yday - 1)
        return spark.range(1, self.sales + 1).select(
            col("id").alias("sale_id"),
            self._between("customer", 1, self.customers).alias("customer_id"),
            self._between("product", 1, self.products).alias("product_id"),
            self._between("quantity", 1, _MOST_UNITS).alias("quantity"),
            date_sub(lit(self.run_date), days_back.cast("int")).alias("sale_date"),
        )

    def deliveries(self, spark: SparkSession, rows_per_file: int = 10_000) -> DataFrame:
        """Return the day's data as ``landing_files`` rows: customers and products as CSV, sales as JSON lines."""
        files_df = union_by_name(
            self._files("customers", self.customer_rows(spark), rows_per_file),
            self._files("products", self.product_rows(spark), rows_per_file),
            self._files("sales", self.sale_rows(spark), rows_per_file),
        )
        arrived_at = timestamp_literal(datetime.combine(self.run_date, time()))
        return files_df.select(
            xxhash64("file_name").alias("delivery_id"),
            "file_name",
            arrived_at.alias("arrived_at"),
            "body",
        )

    def _files(self, entity: str, df: DataFrame, rows_per_file: int) -> DataFrame:
        schema = RECORD_SCHEMAS[entity]
        row_id = col(schema.names[0])
        if entity == "sales":
            suffix = "json"
            header = ""
            line = json_line(schema)
        else:
            suffix = "csv"
            header = ",".join(schema.names) + "\n"
            line = to_csv(struct(*schema.names), CSV_DIALECT)
        lines = sort_array(
            collect_list(struct(row_id.alias("id"), line.alias("text")))
        )["text"]
        return (
            df.groupBy(floor((row_id - 1) / rows_per_file).alias("number"))
            .agg(concat(lit(header), array_join(lines, "\n"), lit("\n")).alias("body"))
            .withColumn(
                "file_name",
                format_string(
                    f"{entity}_{self.run_date.isoformat()}_%03d.{suffix}", "number"
                ),
            )
        )

    def _between(self, salt: str, min_value: int, max_value: int) -> Column:
        hashed = xxhash64("id", lit(salt), lit(self.run_date), lit(self.seed))
        return pmod(hashed, lit(max_value - min_value + 1)) + min_value

    def _one_of(self, salt: str, choices: Sequence[str]) -> Column:
        return get(
            lit(list(choices)), self._between(salt, 0, len(choices) - 1).cast("int")
        )

    def _word(self, salt: str, num_syllables: int) -> Column:
        return concat(
            *(
                self._one_of(f"{salt} {index}", _SYLLABLES)
                for index in range(num_syllables)
            )
        )
