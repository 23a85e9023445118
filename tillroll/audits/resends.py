"""Audit the side effects of loading each file name only once.

The loader deduplicates by file name, so a correction sent under an existing name is ignored, while old rows
sent under a new name are loaded again. These reports cover both cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import skew_join
from tillroll.schemas import LINEAGE_SCHEMA
from tillroll.sources.deliveries import infer_entity, route_by_entity
from tillroll.sources.formats import explode_lines
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Assign each delivery an ``outcome``. Bodies are read once and compared by hash to avoid shuffling them."""
    digests = materialize(
        deliveries.withColumns(
            {"digest": sha2("body", 256), "bytes": octet_length("body")}
        ).drop("body"),
        "digests",
    )
    first_delivery = F.min(struct("arrived_at", "delivery_id", "digest")).alias("first")
    outcome = (
        when(col("first").isNull(), "unrouted")
        .when(col("delivery_id") == col("first.delivery_id"), "loaded")
        .when(col("digest") == col("first.digest"), "repeated")
        .otherwise("changed")
    )
    return skew_join(
        digests,
        route_by_entity(digests).groupBy("file_name").agg(first_delivery),
        "file_name",
        "left",
    ).select(
        "delivery_id",
        "file_name",
        infer_entity(col("file_name")).alias("entity"),
        col("bytes").cast("long"),
        outcome.alias("outcome"),
        col("first.delivery_id").alias("loaded_delivery_id"),
    )


def find_unloaded_lines(deliveries: DataFrame) -> DataFrame:
    """Return the distinct lines of changed deliveries that are missing from all loaded files of the same entity.

    Each is reported with its first delivery. Other lines are compared by hash, so their text is never shuffled.
    """
    outcomes = materialize(
        classify_deliveries(deliveries).select("delivery_id", "outcome"), "outcomes"
    )
    changed, loaded = (
        outcomes.where(col("outcome") == name).drop("outcome")
        for name in ("changed", "loaded")
    )

    def extract_hashed_lines(files: DataFrame) -> DataFrame:
        lines = explode_lines(
            route_by_entity(files), skip=when(col("entity") == "sales", 0).otherwise(1)
        )
        return lines.withColumn("line", sha2(concat_ws(" ", "entity", "raw_line"), 256))

    first_delivery = F.min(
        struct("arrived_at", "delivery_id", "file_name", "entity", "raw_line")
    ).alias("first")
    candidates = materialize(
        extract_hashed_lines(deliveries.join(changed, "delivery_id"))
        .groupBy("line")
        .agg(first_delivery),
        "suspects",
    )
    line_hashes = extract_hashed_lines(deliveries).select("delivery_id", "line")
    matches = skew_join(line_hashes, candidates.select("line"), "line", "left_semi")
    loaded_hashes = (
        matches.join(loaded, "delivery_id", "left_semi").select("line").distinct()
    )
    missing = candidates.join(loaded_hashes, "line", "left_anti").select("first.*")
    return missing.select("entity", "file_name", "delivery_id", "raw_line")


def count_resent_by_file(df: DataFrame) -> DataFrame:
    """Count each file's resent rows: those whose record was first loaded from a different file.

    Finds the first file of each record, then subtracts each file's new rows from its total. This needs no
    join, however many files share a record.
    """
    record_columns = [name for name in df.columns if name not in LINEAGE_SCHEMA.names]
    record_counts = df.groupBy(*record_columns, "source_file").agg(
        F.min("loaded_at").alias("at"), count("*").alias("new_rows")
    )
    first_loads = record_counts.groupBy(*record_columns).agg(
        F.min(struct("at", "source_file", "new_rows")).alias("first")
    )
    total_rows = F.sum("rows")
    new_rows = coalesce(F.sum("new_rows"), lit(0))
    return (
        union_by_name(
            df.select("source_file", lit(1).alias("rows")),
            first_loads.select("first.*"),
        )
        .groupBy("source_file")
        .agg(
            total_rows.alias("row_count"), (total_rows - new_rows).alias("resent_rows")
        )
        .withColumn("resent_share", col("resent_rows") / col("row_count"))
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every delivery as loaded, repeated unchanged, changed under an existing file name, or unrouted."""
    return classify_deliveries(read_table(spark, data_dir, "landing_files"))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines that need resending because they arrived only under an already loaded file name."""
    return find_unloaded_lines(read_table(spark, data_dir, "landing_files"))


def resent_rows_by_file(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each loaded file's rows that duplicate an earlier file, to detect a day's data being sent twice."""
    tables = Bronze.of(spark, data_dir, warehouse_dir).by_name()
    return union_by_name(
        *(
            count_resent_by_file(df).select(lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )
