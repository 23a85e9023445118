"""Export bronze tables in the same file formats as the source deliveries.

Each export is the warehouse folder ``exports/<entity>_<run date>`` and contains the files of a single run.
Files are written to a staging folder that is then moved into place, so readers never see a partial export.
The previous export is archived under ``_superseded``.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, convert_timezone, lit

from tillroll.defaults import RUN_DATE
from tillroll.functions.dates import FULL_DATE_RANGE_MS, from_epoch_millis
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.operators.concurrent import run_concurrently
from tillroll.operators.frames import union_by_name
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.sources.formats import json_line
from tillroll.storage.warehouse import Warehouse

# Escape quotes by doubling them and preserve whitespace. Spark defaults to backslash escaping and trimming.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
_CSV_FILE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def exports_root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports"


def dated_folder(exports_dir: str, entity: str, run_date: date) -> str:
    return f"{exports_dir.rstrip('/')}/{entity}_{run_date.isoformat()}"


def export_folder(warehouse: Warehouse, entity: str, run_date: date) -> str:
    return dated_folder(exports_root(warehouse), entity, run_date)


def write_csv(
    warehouse: Warehouse,
    entity: str,
    rows: DataFrame,
    run_date: date,
    compression: str = "none",
) -> DataFrame:
    """Export customers or products as CSV, and return the records read back from the files."""
    columns = RECORD_SCHEMAS[entity].names
    folder = export_folder(warehouse, entity, run_date)
    _publish(
        warehouse,
        folder,
        rows.select(*columns),
        "csv",
        compression=compression,
        **_CSV_FILE_OPTIONS,
    )
    return read_export(
        warehouse.spark, exports_root(warehouse), entity, run_date
    ).select(*columns)


def write_json_lines(
    warehouse: Warehouse,
    entity: str,
    rows: DataFrame,
    run_date: date,
    compression: str = "none",
) -> DataFrame:
    """Export sales as JSON lines, and return the lines read back from the files as a ``json_line`` column."""
    folder = export_folder(warehouse, entity, run_date)
    _publish(
        warehouse,
        folder,
        rows.select(json_line(RECORD_SCHEMAS[entity])),
        "text",
        compression=compression,
    )
    return rows.sparkSession.read.text(folder).toDF("json_line")


def export_bronze(
    warehouse: Warehouse, bronze: Bronze, run_date: date, compression: str = "none"
) -> None:
    """Export all three tables for one run date. Readers can infer the ``compression`` from the file extensions."""
    run_concurrently(
        warehouse.spark,
        partial(
            write_csv, warehouse, "customers", bronze.customers, run_date, compression
        ),
        partial(
            write_csv, warehouse, "products", bronze.products, run_date, compression
        ),
        partial(
            write_json_lines, warehouse, "sales", bronze.sales, run_date, compression
        ),
    )


def read_export(
    spark: SparkSession, exports_dir: str, entity: str, run_date: date
) -> DataFrame:
    """Read an export as bronze rows, with the file modification time as ``loaded_at``. Fails on malformed records."""
    schema = RECORD_SCHEMAS[entity]
    folder = dated_folder(exports_dir, entity, run_date)
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    lineage = {
        "source_file": concat_ws(
            "/", lit(folder.rpartition("/")[2]), "_metadata.file_name"
        ),
        "loaded_at": convert_timezone(None, lit("UTC"), modified_at),
    }
    if entity == "sales":
        sales_df = spark.read.json(
            folder, ", ".join(f"{name} long" for name in schema.names), mode="FAILFAST"
        )
        return sales_df.withColumns(
            {
                "sale_date": from_epoch_millis(col("sale_date"), FULL_DATE_RANGE_MS),
                **lineage,
            }
        )
    return (
        spark.read.options(**_CSV_FILE_OPTIONS)
        .csv(folder, schema, multiLine=True, mode="FAILFAST")
        .withColumns(lineage)
    )


def _publish(
    warehouse: Warehouse, folder: str, rows: DataFrame, file_format: str, **options: str
) -> None:
    fs = warehouse.files
    export_name = folder.rpartition("/")[2]
    with fs.temporary_folder(f"{warehouse.root}/_drafts") as staging_dir:
        rows.write.save(f"{staging_dir}/{export_name}", format=file_format, **options)
        if fs.exists(folder):
            fs.move(folder, f"{warehouse.root}/_superseded/{export_name}-{uuid4().hex}")
        fs.move(f"{staging_dir}/{export_name}", folder)


def export_dimensions_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export bronze customers and products as CSV, and return the records read back from the files."""
    warehouse = Warehouse.at(spark, warehouse_dir)

    def export_entity(entity: str) -> DataFrame:
        return write_csv(
            warehouse,
            entity,
            read_bronze(spark, data_dir, warehouse_dir, entity),
            run_date,
        )

    customers_df, products_df = run_concurrently(
        spark, partial(export_entity, "customers"), partial(export_entity, "products")
    )
    return union_by_name(
        customers_df.select(lit("customers").alias("entity"), "*").withColumnRenamed(
            "customer_id", "record_id"
        ),
        products_df.select(lit("products").alias("entity"), "*").withColumnRenamed(
            "product_id", "record_id"
        ),
    )


def export_sales_json(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export bronze sales as JSON lines, and return the lines read back from the files."""
    sales_df = read_bronze(spark, data_dir, warehouse_dir, "sales")
    return write_json_lines(
        Warehouse.at(spark, warehouse_dir), "sales", sales_df, run_date
    )
