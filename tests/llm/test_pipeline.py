"""Test that each stage affects only its target documents. All low-quality, toxic and secret content is synthetic."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_document_rows,
    replace_random_words,
    generate_text,
    with_extra_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillroll.llm.corpus import read_corpus
from tillroll.llm.tokens import vocabulary_path
from tillroll.storage.scratch import materialize


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    item = " ".join(generate_text(20, "item").split()).rstrip(".")
    clean = {doc_id: generate_text(100 + 2 * doc_id, doc_id) for doc_id in range(200)}
    low_quality = {
        doc_id: generate_text(150, doc_id).replace(" ", "### ")
        for doc_id in range(200, 260)
    }
    toxic = {
        doc_id: f"{generate_text(70, doc_id)} nitwit oaf {generate_text(70, -doc_id)}"
        for doc_id in range(260, 320)
    }
    duplicates = {400: clean[7], 401: replace_random_words(clean[90], 2, 0)}
    contaminated = {410: f"{generate_text(100, 410)} {item}."}
    to_sanitize = {
        420: f"{generate_text(450, 420)} {item}.",
        421: f"{generate_text(450, 421)} password=madeupword ends.",
    }
    texts = clean | low_quality | toxic | duplicates | contaminated | to_sanitize
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in range(0, 320, 2)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(texts.items()),
        labels=labels,
        benchmark=[(1, item)],
    )

    docs = with_extra_columns(
        read_corpus(spark, data_dir), "kept", "n_words", "secrets", "contaminated"
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES,
        (low_quality | toxic, duplicates, contaminated, {}),
        strict=False,
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir), name
        ), remaining_ids - set(dropped)
        assert docs.dtypes == input_dtypes and [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ] == sorted(remaining_ids)
    assert_extra_columns_preserved(docs)
    expected = clean | {
        420: f"{generate_text(450, 420)} \n.",
        421: f"{generate_text(450, 421)} [REDACTED] ends.",
    }
    assert collect_sorted_rows(docs.select("doc_id", "text", "n_chars")) == [
        (*row, len(row[1])) for row in expected.items()
    ]

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(corpus_pipeline.VOCABULARY))
    expected_ids = [
        token
        for text in expected.values()
        for token in (*tokenizer.encode(text).ids, corpus_pipeline.END_ID)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected_ids
    )


def test_each_cleaning_stage_handles_edge_case_rows_in_isolation(
    as_if_large, odd_corpus
):
    docs = read_corpus(as_if_large, odd_corpus)
    results = {
        name: stage(as_if_large, docs, odd_corpus)
        for name, stage in corpus_pipeline.STAGES[:-1]
    }
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert (
        results["quality_classifier"].where("text IS NULL OR doc_id IN (3, 4)").count()
        == 0
    )
    assert results["near_duplicates"].count() == docs.count() - 3
    assert (
        results["decontamination"].where("text IS NULL OR doc_id IN (5, 6)").count()
        == 2
    )
    assert collect_sorted_rows(results["secret_scan"]) == collect_sorted_rows(docs)


def test_pipeline_produces_contiguous_sequences(corpus):
    position = 0
    for sequence_id, offset, length in collect_sorted_rows(
        corpus_pipeline.run(*corpus).select("sequence_id", "offset", "length")
    ):
        assert sequence_id * 1024 + offset == position
        position += length
    assert (position > 0) == (read_corpus(*corpus).count() > 0)
