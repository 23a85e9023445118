"""Quality gate between silver and gold: a failure in any of its three checks blocks the gold rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.layers.bronze import Bronze
from tillroll.layers.silver import clean_customers, clean_products
from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.missing import find_missing_keys
from tillroll.operators.skew import skew_join
from tillroll.schemas import SALE_COLUMNS
from tillroll.storage.scratch import materialize

NULL_CHECK, PRICE_CHECK, ORPHAN_CHECK = CHECKS = (
    "customers_null_check",
    "products_price_check",
    "sales_orphan_check",
)


class QualityGateError(ValueError):
    """Raised when the quality gate fails. The message lists every failed check."""


@dataclass(frozen=True)
class GateResult:
    """Issue count per check, in the order of ``CHECKS``."""

    issues: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.issues.values())

    @property
    def message(self) -> str:
        if self.passed:
            return "All data quality checks passed"
        failures = [
            f"{check}: {count} issues found"
            for check, count in self.issues.items()
            if count
        ]
        return f"Data quality checks failed: {', '.join(failures)}"

    def enforce(self) -> None:
        if not self.passed:
            raise QualityGateError(self.message)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (check, count, count == 0, self.message)
            for check, count in self.issues.items()
        ]
        return create_small_df(
            spark,
            rows,
            "check_name string, issues long, passed boolean, gate_message string",
        )


def is_unpriced() -> Column:
    """Return a predicate matching clean products whose price was rounded down to zero."""
    return col("price") <= 0


def find_orphan_sales(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return sales whose customer ID is null or not in ``raw_customers``. Customers dropped by cleaning still match."""
    missing_ids = materialize(
        find_missing_keys(sales, raw_customers, "customer_id"), "customers"
    )
    return union_by_name(
        skew_join(sales, missing_ids, "customer_id", "left_semi"),
        sales.where(col("customer_id").isNull()),
    )


def run_quality_gate(
    customers: DataFrame,
    products: DataFrame,
    raw_sales: DataFrame,
    raw_customers: DataFrame,
) -> GateResult:
    """Run all three checks on the clean customers, clean products and raw sales in a single query."""
    is_incomplete = col("customer_id").isNull() | col("email").isNull()
    # Pre-aggregate by customer so that hot or null keys don't skew the join.
    sales_counts = raw_sales.groupBy("customer_id").count()
    orphan_counts = sales_counts.join(
        raw_customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    check_results = union_by_name(
        customers.agg(
            lit(NULL_CHECK).alias("check"), count_if(is_incomplete).alias("issues")
        ),
        products.agg(
            lit(PRICE_CHECK).alias("check"), count_if(is_unpriced()).alias("issues")
        ),
        orphan_counts.agg(
            lit(ORPHAN_CHECK).alias("check"), F.sum("count").alias("issues")
        ),
    )
    issue_counts = dict(check_results.collect())
    return GateResult({check: issue_counts[check] or 0 for check in CHECKS})


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the three blocking checks and return one row per check. With ``strict``, raise if any fails."""
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    customers = clean_customers(bronze.customers)
    products = clean_products(bronze.products)
    result = run_quality_gate(customers, products, bronze.sales, bronze.customers)
    if strict:
        result.enforce()
    return result.to_frame(spark)


def orphan_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the sales that fail the orphan check, along with their source files."""
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    return find_orphan_sales(bronze.sales, bronze.customers).select(
        *SALE_COLUMNS, "source_file"
    )
