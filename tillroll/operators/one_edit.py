"""Find all pairs of strings at edit distance 1 without an all-pairs comparison.

Two strings differ by one substitution if deleting the same position from both makes them equal, and by one
insertion if deleting a character from the longer gives the shorter. Each string is therefore hashed both
unchanged and with each position deleted, and candidates are found by joining on the hash.

Rehashing a long string for every position would take quadratic time. Instead, it is split into segments,
and each segment's prefix and suffix are hashed once for all positions in that segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

_SEGMENT_LENGTH = 64


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return one ``id_a``, ``id_b`` row for each pair of texts in the same block at edit distance 1.

    ``texts`` must have distinct (``block``, ``text``) rows, each with a unique ``id``. An edit inserts,
    deletes or substitutes one code point.
    """
    # Force a sort-merge join: Spark greatly underestimates the number of variants and might broadcast them.
    variants = _hash_deletion_variants(texts).hint("merge")
    position_a = col("place_a")
    position_b = col("place_b")
    is_substitution = (position_a == position_b) & (col("id_a") < col("id_b"))
    is_insertion = (position_a == 0) & (position_b > 0)
    candidates = (
        variants.toDF("hash", "id_a", "place_a")
        .join(variants.toDF("hash", "id_b", "place_b"), "hash")
        .where(is_substitution | is_insertion)
        .select("id_a", "id_b")
        .distinct()
    )
    # Join the texts back last to keep the shuffle narrow, then compare them to rule out hash collisions.
    text_lookup = texts.select("id", "block", "text")
    return (
        candidates.join(text_lookup.toDF("id_a", "block", "text_a"), "id_a")
        .join(text_lookup.toDF("id_b", "block", "text_b"), ["id_b", "block"])
        .where(levenshtein("text_a", "text_b", 1) == 1)
        .select("id_a", "id_b")
    )


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Compute the ``hash`` of each text with each position (``place``) of each segment deleted.

    Position 0 deletes nothing. Its segment ends one character early instead, to align with a deletion variant.
    """
    text = col("text")
    start = col("start")
    segment = col("piece")
    position = col("place")
    prefix_hash = xxhash64("block", start, left(text, start))
    segments = texts.withColumn(
        "start", explode(sequence(lit(0), length(text), lit(_SEGMENT_LENGTH)))
    ).select(
        "id",
        substr(text, start + 1, lit(_SEGMENT_LENGTH)).alias("piece"),
        xxhash64(prefix_hash, substr(text, start + _SEGMENT_LENGTH + 1)).alias(
            "around"
        ),
        xxhash64(prefix_hash, substr(text, start + _SEGMENT_LENGTH)).alias(
            "around_shorter"
        ),
    )
    full_hash = xxhash64("around_shorter", left(segment, lit(_SEGMENT_LENGTH - 1)))
    deletion_hash = xxhash64(
        "around", concat(left(segment, position - 1), substr(segment, position + 1))
    )
    return segments.withColumn(
        "place", explode(sequence(lit(0), length(segment)))
    ).select(
        when(position == 0, full_hash).otherwise(deletion_hash).alias("hash"),
        "id",
        "place",
    )
