"""Small test corpora. All text, including the low-quality and toxic examples, is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df, get_test_data_dir
from tillroll.llm.corpus import TABLES

_SYLLABLES = (
    "the and ing er on at en re st ou ly ha in ed or an es ti nd wh ble tion".split()
)
# Column names that the operators use internally, plus names that need escaping.
INTERNAL_COLUMN_NAMES = (
    "fingerprint",
    "id_order",
    "bytes",
    "blob",
    "cuts",
    "rank",
    "node",
    "_salt",
    "_carried_0",
    "a.b c`",
)


def generate_text(n_words: int, seed: int | str) -> str:
    """Generate text with sentences of about ten words. Each seed produces a different text."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def replace_random_words(text: str, n_replacements: int, seed: int | str) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs covering nulls, blanks, ties, duplicates, a very long text and a very long word."""
    duplicate_text = generate_text(90, "twice")
    return [
        (1, generate_text(120, 1)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(70, "one id")),
        (7, generate_text(80, "two texts")),
        (None, generate_text(60, "no id")),
        (None, duplicate_text),
        (None, None),
        (
            -(2**62),
            "Ünï çödé   𝒳𝒴 漢字。　 it's  \n\n two\x00<|endoftext|> İ ΟΔΟΣ. é, $5",
        ),
        (2**62, "one"),
        (8, generate_text(250_000, "long")),
        (9, "x" * 20_000 + " tail"),
    ]


def make_document_rows(texts: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    """Expand (doc_id, text) pairs into full document rows, with occasional nulls in the other columns."""
    return [
        (
            doc_id,
            text,
            "en" if index % 7 else None,
            "web" if index % 5 else None,
            len(text) if text else None,
        )
        for index, (doc_id, text) in enumerate(texts, 1)
    ]


def create_docs_df(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, make_document_rows(texts), TABLES["documents"])


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal and extra name. The values are maps, which can't be hashed or sorted."""
    return df.select(
        "*",
        *(
            create_map(lit(1), lit(name)).alias(name)
            for name in INTERNAL_COLUMN_NAMES + extra_names
        ),
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(row[name] == {1: name} for row in rows for name in INTERNAL_COLUMN_NAMES)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name, ddl in TABLES.items():
        schema, rows = to_arrow_schema(StructType.fromDDL(ddl)), list(
            tables.get(name, [])
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def read_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def get_sample_dir() -> str:
    return get_test_data_dir("sf0.01")
