"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and its result is materialized as Parquet, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns, regardless
of name, and update ``n_chars`` where the text changed. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tillroll.llm.corpus import PassthroughColumns, read_corpus
from tillroll.llm.cotraining import classify_quality
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_by_hilbert_order
from tillroll.llm.secret_ledger import find_secrets, redact_secrets
from tillroll.llm.tokens import vocabulary_path
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse

VOCABULARY, END_ID = "byte_bpe_50k.json", 0


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents that the co-trained classifier flags as low quality or toxic.

    Long texts are scored without truncation, and duplicate rows are scored independently. Nulls in other columns
    and tied scores do not cause a row to be dropped.
    """
    passthrough = PassthroughColumns(docs)
    input_df = passthrough.beside(
        {name: col(name) for name in ("doc_id", "text", "source", "lang")}
    )
    return passthrough.restore(
        classify_quality(input_df, read_corpus(spark, sf_dir, "labels")).where("kept"),
        [],
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents connected by at least 80% Jaccard similarity over five-word shingles.

    Keeps exactly one row per group, with the lowest ID (nulls last). Null and blank texts match no other document,
    and long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest, regardless of length.

    Null and empty texts pass through unchanged for any ID. Duplicate rows get the same result.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, benchmark).where("NOT contaminated")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret in texts of any length. Preserves all rows, including duplicates; null texts stay null."""
    return _apply_text_transform(
        docs, lambda df: redact_secrets(find_secrets(df, Warehouse.at(spark, None)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences.

    Null texts are treated as empty, and long texts are split across sequences.
    """
    return pack_by_hilbert_order(docs, vocabulary_path(VOCABULARY), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the pieces of the packed sequences."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``transform`` keeps, with updated ``text`` and ``n_chars`` and only the input columns."""
    passthrough = PassthroughColumns(docs)
    transformed_df = transform(
        passthrough.beside(
            {"doc_id": col("doc_id"), "text": col("text"), "length": length("text")}
        )
    )
    text_col = passthrough.neutral("text")
    n_chars_col = passthrough.neutral("n_chars")
    new_length = when(length("text") != col("length"), length("text")).otherwise(
        col(n_chars_col)
    )
    return passthrough.restore(
        transformed_df.withColumns({text_col: col("text"), n_chars_col: new_length}), []
    )
