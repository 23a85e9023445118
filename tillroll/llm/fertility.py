"""Text quality filters based on the tokenization metrics (fertility) of public tokenizers.

A tokenizer trained on clean prose encodes similar text as long tokens. Symbols, all-caps text and encoded data split
into short tokens, corrupt encodings trigger byte fallback, and filler repeats a few tokens. Normal ranges vary by
language and script, so each group gets its own outlier bounds, computed from the quartiles of its documents.

The texts are read once and never shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    greatest,
    grouping,
    least,
    lit,
    percentile,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    offsets_to_row_indices,
    row_sums,
)
from tillroll.llm.batches import Columns, map_batches
from tillroll.llm.corpus import read_corpus, text_bytes
from tillroll.llm.tokens import ENCODING_BATCH_BYTES, load_encoder, vocabulary_path
from tillroll.llm.words import WORD_CHARACTER, Words, byte_class
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize

_SYMBOL, _ASCII_LETTER, _WIDE_CHARACTER = map(
    byte_class, (rb"[#*$%&|<>]", rb"[A-Za-z]", rb"[\xC0-\xFF]")
)
_REPEAT_WORDS = 3
# Entropy grows with text length up to about this many tokens, so the length used to normalize it is capped here.
_ENTROPY_TOKENS = 256
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = (
    "chars_per_piece",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
)


@dataclass(frozen=True)
class FertilityThresholds:
    """Thresholds for the base rules and the outlier bounds.

    Bounds extend ``fences`` interquartile ranges (IQR) beyond the quartiles. They are at least ``slack`` times the
    median away from the median, or ``fallback_slack`` above it for the byte fallback rate. A language and script
    group with fewer than ``min_documents`` falls back to the script-level bounds. A script below that minimum has
    no bounds, so only the global ``min_entropy`` threshold applies to its metrics.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fences: float = 1.5
    slack: float = 0.1
    fallback_slack: float = 0.05
    min_entropy: float = 0.5
    min_documents: int = 10


def measure_fertility(
    docs: DataFrame, piece_model: str, byte_vocabulary: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, dominant ``script``, base counts and tokenizer metrics.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated word trigram.
    ``chars_per_piece`` and ``fallback_share`` come from a SentencePiece model, ``chars_per_token`` and
    ``token_entropy`` from a byte-level vocabulary. Entropy is about 1 for varied text and 0 for one distinct token.
    """
    schema = ", ".join(
        ["doc_id long, lang string, script string"]
        + [f"{name} long" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in _METRIC_COLUMNS]
    )
    texts = docs.select(
        "doc_id", col("lang").cast("string"), text_bytes().alias("text")
    )
    return map_batches(
        texts,
        partial(_measure_batch, piece_model, byte_vocabulary),
        schema,
        ENCODING_BATCH_BYTES // 2,
    )


def fit_outlier_bounds(
    metrics: DataFrame, thresholds: FertilityThresholds = FertilityThresholds()
) -> DataFrame:
    """Compute ``bands``, the ``low`` and ``high`` bound of each metric, for every ``lang`` and ``script`` present.

    Bounds are fitted on all documents that pass the base rules, deduplicated by their measurements so that
    duplicates can't bias the result. Metrics are rounded to three decimals to limit the memory of exact quartiles.
    """
    valid_metrics = (
        metrics.where(~_fails_base_rules(thresholds)).drop("doc_id").distinct()
    )
    quartiles = [
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in _METRIC_COLUMNS
    ]
    bounds = (
        valid_metrics.groupingSets([["script", "lang"], ["script"]], "script", "lang")
        .agg(
            grouping("lang").alias("any_lang"),
            F.count("*").alias("documents"),
            *quartiles,
        )
        .where(col("documents") >= thresholds.min_documents)
        .select(
            "script",
            "lang",
            "any_lang",
            struct(*(_iqr_bounds(name, thresholds) for name in _METRIC_COLUMNS)).alias(
                "bands"
            ),
        )
    )
    bounds = materialize(bounds, "bands")
    lang_bounds = bounds.where("any_lang = 0").select(
        "script", "lang", col("bands").alias("own")
    )
    return (
        metrics.select("script", "lang")
        .distinct()
        .join(lang_bounds, ["script", "lang"], "left")
        .join(bounds.where("any_lang = 1").select("script", "bands"), "script", "left")
        .select("lang", "script", coalesce("own", "bands").alias("bands"))
    )


def flag_fertility_outliers(
    docs: DataFrame,
    piece_model: str,
    byte_vocabulary: str,
    thresholds: FertilityThresholds = FertilityThresholds(),
) -> DataFrame:
    """Return the ``measure_fertility`` columns plus ``base_failed``, ``kept`` and ``outside`` (the outlier metrics).

    Returns one row per input row, regardless of duplicates or ids. Null text is treated as empty. Text without
    words has zero metrics and fails the base rules, and long text is not truncated. A null ``lang`` falls back to
    the script-level bounds. Bounds are inclusive. Other columns are ignored, and empty input gives empty output.
    """
    metrics = materialize(
        measure_fertility(docs, piece_model, byte_vocabulary), "fertility"
    )
    group_key = xxhash64("script", "lang").alias("group")
    group_bounds = materialize(
        fit_outlier_bounds(metrics, thresholds).select(group_key, "bands"), "bands"
    )

    def flag_outlier(name: str) -> Column:
        value, bounds = col(name), col("bands")[name]
        low = (
            greatest(bounds.low, lit(thresholds.min_entropy))
            if name == "token_entropy"
            else bounds.low
        )
        return when((value < low) | (value > bounds.high), name)

    outlier_metrics = array_compact(array(*map(flag_outlier, _METRIC_COLUMNS)))
    return skew_join(
        metrics.select("*", group_key), group_bounds, "group", "left"
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        _fails_base_rules(thresholds).alias("base_failed"),
        (~_fails_base_rules(thresholds) & (size(outlier_metrics) == 0)).alias("kept"),
        "lang",
        "script",
        *_METRIC_COLUMNS,
        outlier_metrics.alias("outside"),
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check every document against the base rules and the outlier bounds for its language."""
    paths = (
        vocabulary_path(name, tokenizer_dir)
        for name in ("piece_bpe_32k.model", "byte_bpe_50k.json")
    )
    return flag_fertility_outliers(read_corpus(spark, data_dir), *paths).withColumn(
        "outside", array_join("outside", ",")
    )


def detect_dominant_script(text: str) -> str:
    """Return the most common script (first word of a letter's Unicode name), or NONE. Break ties alphabetically."""
    script_counts = Counter()
    for character, count in Counter(text).items():
        if character.isalpha():
            script_counts[unicodedata.name(character, "OTHER").split()[0]] += count
    return max(sorted(script_counts), key=script_counts.get, default="NONE")


def _fails_base_rules(thresholds: FertilityThresholds) -> Column:
    n_words = col("n_words")
    return (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )


def _iqr_bounds(name: str, thresholds: FertilityThresholds) -> Column:
    q1, median, q3 = (col(name)[i] for i in range(3))
    iqr_margin = thresholds.fences * (q3 - q1)
    min_margin = (
        thresholds.fallback_slack
        if name == "fallback_share"
        else thresholds.slack * median
    )
    low = least(q1 - iqr_margin, median - min_margin)
    high = greatest(q3 + iqr_margin, median + min_margin)
    # A low fallback rate or a high entropy is never a quality problem, so leave those sides unbounded.
    low = when(lit(name != "fallback_share"), low)
    high = when(lit(name != "token_entropy"), high)
    return struct(low.alias("low"), high.alias("high")).alias(name)


def _measure_batch(
    piece_model: str, byte_vocabulary: str, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"])
    word_chars = words.count_bytes(WORD_CHARACTER)
    piece_encoder = load_encoder(piece_model)
    pieces, piece_offsets = piece_encoder.encode(batch["text"])
    tokens, token_offsets = load_encoder(byte_vocabulary).encode(batch["text"])
    n_pieces = np.maximum(np.diff(piece_offsets), 1)
    n_tokens = np.maximum(np.diff(token_offsets), 1)
    _, counts, count_offsets = distinct_per_row(tokens, token_offsets)
    entropy = (
        np.log2(n_tokens) - row_sums(counts * np.log2(counts), count_offsets) / n_tokens
    )
    is_mostly_ascii = words.count_bytes(_ASCII_LETTER) > words.count_bytes(
        _WIDE_CHARACTER
    )
    return {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "script": [
            (
                "LATIN"
                if is_latin
                else detect_dominant_script(text.decode(errors="replace"))
            )
            for text, is_latin in zip(words.texts, is_mostly_ascii, strict=True)
        ],
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.count_bytes(_SYMBOL),
        "n_dup_lines": [_count_duplicate_lines(text) for text in words.texts],
        "n_repeat_words": _count_repeated_words(words),
        "chars_per_piece": word_chars / n_pieces,
        "chars_per_token": word_chars / n_tokens,
        "fallback_share": row_sums(piece_encoder.is_fallback[pieces], piece_offsets)
        / n_pieces,
        "token_entropy": np.maximum(entropy, 0)
        / np.log2(np.clip(n_tokens, 2, _ENTROPY_TOKENS)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, words_remaining = words.windows(_REPEAT_WORDS)
    starts = np.flatnonzero(words_remaining >= _REPEAT_WORDS)
    doc_ngram_keys = (
        ngram_hashes
        + offsets_to_row_indices(words.offsets).view(np.uint64) * GOLDEN_GAMMA
    )[starts]
    order = np.argsort(doc_ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(doc_ngram_keys[order]) == 0)
    is_repeated = np.zeros(len(ngram_hashes), bool)
    is_repeated[
        starts[order[np.append(duplicate_indices, duplicate_indices + 1)]][:, None]
        + np.arange(_REPEAT_WORDS)
    ] = True
    return row_sums(is_repeated, words.offsets)
