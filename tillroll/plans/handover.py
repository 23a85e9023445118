"""Replicate bronze to a second warehouse through dated exports and reconcile the result row by row."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.defaults import MERGE_FROM, RUN_DATE
from tillroll.functions.dates import timestamp_literal
from tillroll.layers.bronze import BRONZE_TABLES, Bronze
from tillroll.operators.frames import union_by_name
from tillroll.schemas import ENTITIES, RECORD_SCHEMAS
from tillroll.sources.exports import (
    dated_folder,
    export_bronze,
    exports_root,
    read_export,
)
from tillroll.storage.increments import create_bookmark
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Transaction, Warehouse

HANDOVER_SUMMARY = "quality.handover_summary"
DIFF_TABLES = {entity: f"quality.handover_differences_{entity}" for entity in ENTITIES}


def import_exports(receiver: Warehouse, exports_dir: str, run_date: date) -> None:
    """Overwrite the receiver's bronze tables with the export for ``run_date`` in one commit.

    Each export is a full snapshot, so it replaces the previous import. An unchanged export is skipped.
    Raises ``ValueError`` if the receiver's bronze tables contain rows from any other source.
    """
    with receiver.transaction() as transaction:
        transaction.together(
            *(
                partial(
                    _import_entity_export, transaction, exports_dir, entity, run_date
                )
                for entity in ENTITIES
            )
        )


def _import_entity_export(
    transaction: Transaction, exports_dir: str, entity: str, run_date: date
) -> None:
    spark = transaction.spark
    table = BRONZE_TABLES[entity]
    progress_key = f"picked up {entity}"
    last_import = transaction.progress(progress_key) or {}
    has_rows = transaction.has(table) and bool(transaction.folders(table))
    if has_rows and last_import.get("table") != create_bookmark(transaction, table):
        raise ValueError(
            f"{table} of the receiver has changes of its own, which the export would replace."
        )
    export_files = spark.read.format("binaryFile").load(
        dated_folder(exports_dir, entity, run_date)
    )
    fingerprint = list(
        export_files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )
    if not has_rows or last_import["files"] != fingerprint:
        transaction.replace(table, read_export(spark, exports_dir, entity, run_date))
        transaction.record_progress(
            progress_key,
            {"files": fingerprint, "table": create_bookmark(transaction, table)},
        )


def compare_rows(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return ``sent_rows``, ``received_rows`` and ``received_distinct`` for each ``record`` with mismatched counts.

    Records with matching counts are aggregated into one row with a null ``record``, so the result grows only
    with the number of mismatches. The comparison is null-safe.
    """
    columns = sent.columns
    combined = union_by_name(
        sent.withColumn("_sent", lit(True)), received.withColumn("_sent", lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        count_if("_sent").alias("_out"), count_if(~col("_sent")).alias("_in")
    )
    return counts.groupBy(
        when(col("_out") != col("_in"), struct(*columns)).alias("record")
    ).agg(
        F.sum("_out").alias("sent_rows"),
        F.sum("_in").alias("received_rows"),
        count_if(col("_in") > 0).alias("received_distinct"),
    )


def reconcile(receiver: Warehouse, sent: Bronze) -> DataFrame:
    """Compare the receiver's bronze tables with ``sent``, store the differences, and return summary counts."""
    with scratch_space(
        receiver.spark
    ) as materialize, receiver.transaction() as transaction:

        def reconcile_entity(entity: str, sent_df: DataFrame) -> DataFrame:
            columns = RECORD_SCHEMAS[entity].names
            comparison = materialize(
                compare_rows(
                    sent_df.select(*columns),
                    transaction.read(BRONZE_TABLES[entity]).select(*columns),
                )
            )
            mismatches = comparison.where(col("record").isNotNull())
            transaction.replace(
                DIFF_TABLES[entity],
                mismatches.select("record.*", "sent_rows", "received_rows"),
            )
            return _summarize_comparison(comparison, f"raw_{entity}")

        summaries = transaction.together(
            *(
                partial(reconcile_entity, *pair)
                for pair in zip(ENTITIES, sent, strict=True)
            )
        )
        return transaction.replace(HANDOVER_SUMMARY, union_by_name(*summaries))


def _summarize_comparison(comparison: DataFrame, table_name: str) -> DataFrame:
    count_diff = col("sent_rows") - col("received_rows")
    counts = comparison.drop("record").withColumns(
        {
            "missing_rows": greatest(count_diff, lit(0)),
            "extra_rows": greatest(-count_diff, lit(0)),
        }
    )
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    return counts.agg(lit(table_name).alias("table_name"), *sums)


def export_handover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    receiver_dir: str | None = None,
    run_date: date = RUN_DATE,
    provisional_until: datetime = MERGE_FROM,
    compression: str = "gzip",
) -> DataFrame:
    """Export bronze, import it into a second warehouse, and count the receiver's missing and extra rows.

    Rows loaded before ``provisional_until`` are published first, then replaced by the full export.
    JSON Lines repeats the field names in every row, so files are compressed unless ``compression`` is "none".
    """
    sender = Warehouse.at(spark, warehouse_dir)
    receiver = Warehouse.at(spark, receiver_dir)
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    export_bronze(
        sender,
        bronze.where(col("loaded_at") < timestamp_literal(provisional_until)),
        run_date,
        compression,
    )
    export_bronze(sender, bronze, run_date, compression)
    import_exports(receiver, exports_root(sender), run_date)
    return reconcile(receiver, bronze)
