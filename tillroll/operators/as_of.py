"""Point-in-time join of facts with a versioned dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct

from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import SALT_COLUMN, Salting


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact with the attributes of its key's latest version at or before ``fact_time``.

    ``versions`` must have at most one row per key and timestamp. Facts and versions are sorted into one
    timeline per key, and the versions are forward-filled. This takes one shuffle and avoids join fan-out, so
    the cost per fact does not grow with the number of versions. Hot keys are salted. They are detected from
    ``keys_like`` if provided, as in ``skew_join``.
    """
    attribute_columns = [
        name for name in versions.columns if name not in (key, version_time)
    ]
    valid_versions = versions.where(
        col(key).isNotNull() & col(version_time).isNotNull()
    )
    salting = Salting.measure(facts if keys_like is None else keys_like, key)
    timeline = union_by_name(
        salting.deal(facts).withColumns(
            {"_time": col(fact_time), "_is_fact": lit(True)}
        ),
        salting.copy(valid_versions).select(
            key,
            SALT_COLUMN,
            col(version_time).alias("_time"),
            lit(False).alias("_is_fact"),
            struct(*attribute_columns).alias("_version"),
        ),
    )
    window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy("_time", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_version", last("_version", ignorenulls=True).over(window))
        .where("_is_fact")
        .select(*facts.columns, "_version.*")
    )
