"""Find fact keys that are missing from a dimension, without shuffling the fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.skew import skew_join


def find_missing_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null fact keys that have no match in the dimension.

    Once materialized, the result is usually small enough to broadcast even when the dimension is not.
    """
    fact_keys = facts.select(key).dropna().distinct()
    return skew_join(
        fact_keys, dimension.select(key).distinct(), key, "left_anti", keys_like=facts
    )
