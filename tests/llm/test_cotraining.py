"""Test classifier accuracy on held-out labels. The low-quality and toxic examples are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, get_test_data_dir
from tillroll.llm.corpus import TABLES, read_corpus
from tillroll.llm.cotraining import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    quality_scores,
)
from tillroll.llm.logistic import SparseRows, fit_logistic, sigmoid


def test_fit_recovers_known_weights_and_keeps_prior_mean_for_unseen_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.0, -2.0, 0.0])
    labels = rng.random(20_000) < sigmoid(features @ weights)
    fitted = fit_logistic(
        SparseRows.of_dense(features), labels, np.ones(4), np.array([0, 0, 0, 7.0])
    )
    assert fitted == pytest.approx([*weights, 7], abs=0.08)


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    docs, labels = (
        read_corpus(spark, get_test_data_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels.where("doc_id % 3 > 0")).drop("text")
    held_out = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    for target in ("quality", "toxic"):
        scores = held_out[f"{target}_score"]
        true_labels = held_out[target]
        assert ((scores > 0.5) == true_labels).mean() > 0.96 and abs(
            scores.mean() - true_labels.mean()
        ) < 0.02
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.98


def test_co_training_generalizes_to_unlabelled_topics(as_if_large):
    """Two sources each have one labelled and one unlabelled topic. The unlabelled topics also appear in a third."""

    def make_document(doc_id: int, topic: str, source: str) -> tuple:
        words = Random(doc_id).choices(
            [f"{topic}{letter}" for letter in "abcdefghijkl"], k=30
        )
        return doc_id, " ".join(words), "en", source, None

    topic_sources = [
        ("news", "press"),
        ("spam", "farm"),
        ("arts", "press"),
        ("scam", "farm"),
    ]
    topic_sources += [("arts", "blog"), ("scam", "blog")]
    docs = create_df(
        as_if_large,
        [make_document(doc_id, *topic_sources[doc_id % 6]) for doc_id in range(1800)],
        TABLES["documents"],
    )
    labels = [(doc_id, 1 - doc_id % 6, 0) for doc_id in range(1200) if doc_id % 6 < 2]
    labels = create_df(as_if_large, labels, TABLES["labels"])

    def compute_blog_accuracy(rounds: int) -> float:
        model = co_train(docs, labels, ["quality"], CoTrainingConfig(rounds=rounds))
        assert not rounds or model.taught[0]["quality", "content"] >= 600
        scores = model.score(docs.where("source = 'blog'")).collect()
        return np.mean(
            [(row.quality_score > 0.5) == (row.doc_id % 2 == 0) for row in scores]
        )

    assert compute_blog_accuracy(0) < 0.6 and compute_blog_accuracy(3) > 0.95


def test_scores_every_row_and_rejects_blank_texts(corpus):
    scores = quality_scores(*corpus).collect()
    texts = read_rows(corpus[1])
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in texts)
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in scores
    )
    blank_ids = {doc_id for doc_id, text in texts if not (text or "").strip()} - {None}
    assert not any(row.kept for row in scores if row.doc_id in blank_ids)


def test_keeps_all_non_blank_texts_when_labels_are_empty(spark):
    docs = with_extra_columns(
        create_docs_df(spark, make_edge_case_texts()),
        "kept",
        "quality",
        "fields",
        "toxic_score",
    )
    scored_df = classify_quality(docs, create_df(spark, [], TABLES["labels"]))
    expected = [
        (doc_id, 0.5, bool((text or "").strip()))
        for doc_id, text in make_edge_case_texts()
    ]
    assert collect_sorted_rows(
        scored_df.select("doc_id", "quality_score", "kept")
    ) == sort_rows(expected)
    assert_extra_columns_preserved(scored_df)


def test_single_class_training_predicts_that_class(spark):
    texts = [(doc_id, generate_text(80, doc_id)) for doc_id in range(40)]
    labels = create_df(
        spark, [(doc_id, 1, 0) for doc_id in range(20)], TABLES["labels"]
    )
    assert (
        classify_quality(
            create_docs_df(spark, texts), labels, CoTrainingConfig(max_labelled=10)
        )
        .where("kept")
        .count()
        == 40
    )
