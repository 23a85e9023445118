"""SparkSession setup for the CLI and the tests.

Every job can also run in a caller-provided session: results do not depend on these settings,
including the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting sales when every dimension partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cache generated code for the whole run and share it across the sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("tillroll").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]").config(
                "spark.sql.shuffle.partitions", str(local_cores)
            )
            # Allow parallel reads even for tables of only a few megabytes.
            .config("spark.sql.files.openCostInBytes", "256k")
        )
    return builder.config(map=dict(conf_overrides or {})).getOrCreate()
