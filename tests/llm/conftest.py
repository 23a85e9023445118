from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    passage = " ".join(generate_text(90, "twice").split()[10:40])
    items = [
        (10, passage.upper()),
        (9, passage),
        (9, passage),
        (None, "TAIL"),
        (3, None),
        (4, "?!"),
        (5, "it's two"),
    ]
    labels = [
        (1, 1, 0),
        (1, 1, None),
        (5, 1, 0),
        (7, 1, 0),
        (7, 0, 0),
        (9, 0, 0),
        (None, 0, 1),
        (99, 0, 1),
    ]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        data_dir,
        documents=make_document_rows(make_edge_case_texts()),
        benchmark=items,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(
    request, spark, as_if_large, odd_corpus, empty_corpus
) -> tuple[SparkSession, str]:
    """Return a session and data directory for the sample, edge-case (auto-broadcast disabled) or empty corpus."""
    cases = {
        "sample": (spark, get_sample_dir()),
        "odd": (as_if_large, odd_corpus),
        "empty": (spark, empty_corpus),
    }
    return cases[request.param]
