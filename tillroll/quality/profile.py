"""Column profiling, used to choose validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    when,
)

from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.shares import transform_per_key
from tillroll.operators.sizes import is_estimated_small, rows_per_task
from tillroll.schemas import DATE, DOUBLE, LINEAGE_SCHEMA, LONG, TEXT

# One struct field per supported type, so values from all columns can be counted together.
_VALUE_TYPES = {"whole": LONG, "real": DOUBLE, "text": TEXT, "day": DATE}


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts and min/max statistics."""
    unsupported_columns = [
        field.name for field in df.schema if field.dataType not in _VALUE_TYPES.values()
    ]
    if unsupported_columns:
        raise ValueError(f"Cannot profile the types of {unsupported_columns}")
    value_structs = {
        field.name: F.struct(
            lit(index).alias("column_no"),
            *(
                (
                    col(field.name)
                    if field.dataType == data_type
                    else lit(None).cast(data_type)
                ).alias(value_field)
                for value_field, data_type in _VALUE_TYPES.items()
            ),
        )
        for index, field in enumerate(df.schema)
    }
    value_counts_df = _count_values(df, value_structs)
    # Add a zero-count null row per column so that the columns of an empty table are still reported.
    placeholder_df = create_small_df(
        df.sparkSession,
        [(index, 0) for index in range(len(value_structs))],
        "column_no int, rows long",
    )

    numeric_value = coalesce(col("whole").cast("double"), "real")
    text_length = length("text").cast("long")
    is_not_null = (
        numeric_value.isNotNull() | col("text").isNotNull() | col("day").isNotNull()
    )
    stats_df = (
        union_by_name(value_counts_df, placeholder_df)
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(~is_not_null, col("rows"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(text_length).alias("min_length"),
            F.max(text_length).alias("max_length"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )
    return stats_df.select(
        get(lit(df.columns), col("column_no")).alias("column_name"), "*"
    ).drop("column_no")


def _count_values(df: DataFrame, value_structs: dict[str, Column]) -> DataFrame:
    """Count the ``rows`` per value. Low-cardinality columns share one scan; the rest are aggregated separately."""

    def count_column_values(name: str) -> DataFrame:
        counts_df = transform_per_key(
            df.select(name),
            name,
            lambda bucket_df: bucket_df.groupBy(name).agg(count("*").alias("_rows")),
        )
        return counts_df.select(value_structs[name].alias("cell"), "_rows").select(
            "cell.*", col("_rows").alias("rows")
        )

    high_cardinality_columns = _find_high_cardinality_columns(df)
    count_dfs = [count_column_values(name) for name in high_cardinality_columns]
    if low_cardinality_structs := [
        struct
        for name, struct in value_structs.items()
        if name not in high_cardinality_columns
    ]:
        unpivoted_df = df.select(inline(array(*low_cardinality_structs)))
        count_dfs.append(
            unpivoted_df.groupBy("column_no", *_VALUE_TYPES).agg(
                count("*").alias("rows")
            )
        )
    return union_by_name(*count_dfs)


def _find_high_cardinality_columns(df: DataFrame) -> list[str]:
    """Return the columns whose approximate distinct count exceeds their share of one task's row budget.

    The estimate affects only the query plan, not the reported counts.
    """
    if is_estimated_small(df):
        return []
    max_distinct = rows_per_task(df.sparkSession) / len(df.columns)
    estimates = df.agg(*map(approx_count_distinct, df.columns)).first()
    return [
        name
        for name, estimate in zip(df.columns, estimates, strict=True)
        if estimate > max_distinct
    ]


def bronze_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile every bronze business column: null count, distinct count, top value frequency and min/max."""
    return union_by_name(
        *(
            profile_table(df.drop(*LINEAGE_SCHEMA.names)).select(
                lit(table_name).alias("table_name"), "*"
            )
            for table_name, df in Bronze.of(spark, data_dir, warehouse_dir)
            .by_name()
            .items()
        )
    )
