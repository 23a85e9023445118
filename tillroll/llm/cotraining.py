"""Train document classifiers from a small labelled set by co-training on two feature views.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998). A text content classifier and a
page metadata classifier are first fitted on a sample of the labels. In each round, both score the rest of the corpus.
When one is confident and the other is not, the confident prediction becomes a pseudo-label for the other view.
Held-out labels are used to calibrate both views and to weight them in the final score.

Pseudo-labels are never collected to the driver. Each task sums their loss gradient and an upper bound on the curvature
per feature. The learner is then refitted on its labels plus that quadratic bound. Each round takes one scan and
shuffles no text, and the collected data is bounded by the model size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from tillroll.llm.arrays import lengths_to_offsets, row_sums
from tillroll.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    with_computed_columns,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.logistic import SparseRows, fit_logistic, sigmoid
from tillroll.llm.views import FEATURE_DIMENSIONS, describe, view_inputs
from tillroll.storage.scratch import materialize

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_HOLDOUT_INTERVAL = 4
# A feature's prior standard deviation grows with its absolute log-count ratio between the two classes (Wang and
# Manning, "Baselines and bigrams", 2012), after additive smoothing. Features unseen in training get the minimum.
_SMOOTHING = 20
_LEAST_WIDTH = 0.1
_INTERCEPT_WIDTH = 3.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Up to ``max_labelled`` labelled documents are sampled by hash and split into training and holdout sets. All other
    documents are treated as unlabelled.

    A view is confident in a label if its calibrated probability is at least ``confidence`` and its odds are at least
    ``evidence`` times the base rate odds. A view that only predicts the base rate therefore produces no pseudo-labels.
    """

    rounds: int = 3
    confidence: float = 0.95
    evidence: float = 4.0
    max_labelled: int = 10_000
    fields: tuple[str, ...] = ("source", "lang")


@dataclass(frozen=True)
class LabelModel:
    """Model for one target: per-view ``weights`` and ``calibration``, and ``blend`` coefficients to combine views."""

    base_logit: float
    weights: dict[str, np.ndarray]
    calibration: dict[str, np.ndarray]
    blend: np.ndarray

    def view_logits(self, views: dict[str, SparseRows]) -> dict[str, np.ndarray]:
        return {
            name: _affine(self.calibration[name], views[name].dot(self.weights[name]))
            for name in FEATURE_DIMENSIONS
        }

    def chances(self, views: dict[str, SparseRows]) -> np.ndarray:
        return sigmoid(_affine(self.blend, *self.view_logits(views).values()))


@dataclass(frozen=True)
class CoTrainingResult:
    """The fitted model for each target, and per-round counts of the pseudo-labels each target and view received."""

    models: dict[str, LabelModel]
    fields: tuple[str, ...]
    taught: list[Counter]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words`` and each target's predicted probability as ``<target>_score``."""
        models_bc = docs.sparkSession.sparkContext.broadcast(self.models)
        schema = ", ".join(
            ["n_words long", *(f"{target}_score double" for target in self.models)]
        )
        return with_computed_columns(
            docs, view_inputs(self.fields), partial(_score, models_bc), schema
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainingResult:
    """Co-train a model for each of ``targets``, which are 0/1 columns of ``labels``, keyed by ``doc_id``.

    Null labels, conflicting labels and labels with no matching document are ignored.
    """
    sample_df = materialize(
        _sample_labels(docs, labels, targets, schedule.max_labelled), "labels"
    )
    inputs_df = docs.select(
        "doc_id",
        *(expr.alias(name) for name, expr in view_inputs(schedule.fields).items()),
    )
    learners = _build_learners(_featurize_sample(inputs_df, sample_df), targets)
    models = {target: learner.fit() for target, learner in learners.items()}

    unlabelled_df = inputs_df.join(
        broadcast(sample_df.select("doc_id")), "doc_id", "left_anti"
    )
    pseudo_label_counts = []
    for _ in range(schedule.rounds):
        models_bc = docs.sparkSession.sparkContext.broadcast(models)
        schema = "target string, view string, feature int, slope double, curvature double, documents long"
        sums = [F.sum(name).alias(name) for name in ("slope", "curvature", "documents")]
        loss_stats = map_partitions(
            unlabelled_df,
            partial(_aggregate_pseudo_labels, models_bc, schedule),
            schema,
        )
        loss_stats = (
            loss_stats.groupBy("target", "view", "feature").agg(*sums).toArrow()
        )
        models_bc.destroy()
        intercept_rows = loss_stats.filter(pc.field("feature") == 0).to_pylist()
        pseudo_label_counts.append(
            Counter(
                {
                    (row["target"], row["view"]): row["documents"]
                    for row in intercept_rows
                }
            )
        )
        if not pseudo_label_counts[-1]:
            break
        for (target, view), n_docs in pseudo_label_counts[-1].items():
            view_stats = loss_stats.filter(
                (pc.field("target") == target) & (pc.field("view") == view)
            )
            learners[target].learn(view, view_stats, n_docs)
        models = {target: learner.fit() for target, learner in learners.items()}
    return CoTrainingResult(models, schedule.fields, pseudo_label_counts)


def classify_quality(
    docs: DataFrame, labels: DataFrame, schedule: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on the ``quality`` and ``toxic`` labels, and add ``n_words``, both scores and ``kept``.

    ``kept`` is true when ``quality_score`` is at least 0.5 and ``toxic_score`` is at most 0.5. Both thresholds are
    inclusive, so every document meets them when there are no labels. Text that is null or has no words is never kept.
    Null metadata is treated as an ordinary value, and long text is not truncated. Each input row produces one output
    row with its other columns preserved, including duplicates and regardless of id. Empty input gives empty output.
    """
    scored_df = co_train(docs, labels, ("quality", "toxic"), schedule).score(docs)
    return scored_df.withColumn(
        "kept", F.expr("n_words > 0 AND quality_score >= 0.5 AND toxic_score <= 0.5")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether it is kept."""
    classified_df = classify_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return classified_df.select("doc_id", "quality_score", "toxic_score", "kept")


class _Learner:
    """Fits the model for one target. Each view's prior accumulates the quadratic loss bounds of its pseudo-labels."""

    def __init__(self, views: dict[str, SparseRows], labels: np.ndarray):
        labelled = np.flatnonzero(~np.isnan(labels))
        is_holdout = np.zeros(len(labels), bool)
        # Sort by label first to stratify the train/holdout split.
        is_holdout[
            labelled[np.argsort(labels[labelled], kind="stable")][
                _HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL
            ]
        ] = True
        is_train = ~np.isnan(labels) & ~is_holdout
        self._labels = labels[is_train]
        self._held_labels = labels[is_holdout]
        self._rows = {name: rows.where(is_train) for name, rows in views.items()}
        self._held = {name: rows.where(is_holdout) for name, rows in views.items()}
        self._base_rate = (labels[labelled].sum() + 1) / (len(labelled) + 2)
        self._stiffness = {name: self._prior_widths(name) ** -2 for name in views}
        self._pull = {name: np.zeros(dim) for name, dim in FEATURE_DIMENSIONS.items()}
        self._weights: dict[str, np.ndarray] = {}

    def learn(self, view: str, loss_stats: pa.Table, n_docs: int) -> None:
        """Add one round's pseudo-labels to the view's prior, capping their total weight at that of the true labels."""
        weight = min(1, len(self._labels) / n_docs)
        features, gradient, curvature = (
            loss_stats[name].to_numpy() for name in ("feature", "slope", "curvature")
        )
        self._stiffness[view][features] += weight * curvature
        self._pull[view][features] += weight * (
            curvature * self._weights.pop(view)[features] - gradient
        )

    def fit(self) -> LabelModel:
        calibration, logits = {}, []
        for name, precision in self._stiffness.items():
            if name not in self._weights:
                weights = fit_logistic(
                    self._rows[name],
                    self._labels,
                    precision,
                    self._pull[name] / precision,
                )
                self._weights[name] = weights.astype(np.float32)
            raw_logits = self._held[name].dot(self._weights[name])
            calibration[name] = self._calibrate(0, raw_logits)
            logits.append(_affine(calibration[name], raw_logits))
        base_logit = _logit(self._base_rate)
        # For independent views, the combined logit is their sum minus the base rate logit, which both include.
        return LabelModel(
            base_logit,
            dict(self._weights),
            calibration,
            self._calibrate(-base_logit, *logits),
        )

    def _calibrate(self, intercept: float, *logits: np.ndarray) -> np.ndarray:
        """Fit an intercept and slopes on the holdout set. If that set is small, the prior keeps the slopes near 1."""
        rows = SparseRows.of_dense(
            np.column_stack([np.ones(len(self._held_labels)), *logits])
        )
        prior_mean = np.array([intercept, *[1.0] * len(logits)])
        return fit_logistic(
            rows, self._held_labels, np.ones(len(prior_mean)), prior_mean
        )

    def _prior_widths(self, view: str) -> np.ndarray:
        classes = (self._labels, self._base_rate), (
            1 - self._labels,
            1 - self._base_rate,
        )
        rows = self._rows[view]
        dim = FEATURE_DIMENSIONS[view]
        pos_counts, neg_counts = (
            rows.add_to(np.zeros(dim), mask) / rate + _SMOOTHING
            for mask, rate in classes
        )
        return np.append(
            _INTERCEPT_WIDTH, np.abs(np.log(pos_counts / neg_counts))[1:] + _LEAST_WIDTH
        )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _affine(coefficients: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    return coefficients[0] + sum(
        slope * column for slope, column in zip(coefficients[1:], columns, strict=True)
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limit: int
) -> DataFrame:
    binary_labels = {
        name: (col(name).cast("double") > 0).cast("double") for name in targets
    }
    consensus = [
        when(F.min(expr) == F.max(expr), F.min(expr)).alias(name)
        for name, expr in binary_labels.items()
    ]
    valid_df = (
        labels.groupBy("doc_id").agg(*consensus).dropna("all", subset=list(targets))
    )
    return (
        valid_df.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def _featurize_sample(inputs_df: DataFrame, sample_df: DataFrame) -> pa.Table:
    """Collect the sample's features and labels in hash order, deduplicated to one row per ``doc_id``."""
    suffix_types = {"features": "array<int>", "values": "array<float>"}
    columns = {
        f"{view}_{suffix}": dtype
        for view in FEATURE_DIMENSIONS
        for suffix, dtype in suffix_types.items()
    }
    schema = ", ".join(["doc_id long", *map(" ".join, columns.items())])
    features_df = map_batches(
        inputs_df.join(broadcast(sample_df), "doc_id", "left_semi"),
        _extract_features,
        schema,
    )
    deduped_df = (
        features_df.groupBy("doc_id")
        .agg(F.max(struct(*columns)).alias("views"))
        .select("doc_id", "views.*")
    )
    return (
        deduped_df.join(broadcast(sample_df), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .toArrow()
    )


def _build_learners(sample: pa.Table, targets: Sequence[str]) -> dict[str, _Learner]:
    views = {name: _to_sparse_rows(sample, name) for name in FEATURE_DIMENSIONS}
    return {target: _Learner(views, sample[target].to_numpy()) for target in targets}


def _to_sparse_rows(sample: pa.Table, view: str) -> SparseRows:
    features = sample[f"{view}_features"]
    values = sample[f"{view}_values"]
    offsets = lengths_to_offsets(pc.list_value_length(features).to_numpy())
    return SparseRows(
        pc.list_flatten(features).to_numpy(),
        pc.list_flatten(values).to_numpy(),
        offsets,
    )


def _extract_features(batch: pa.RecordBatch) -> Columns:
    columns = {"doc_id": batch["doc_id"]}
    for name, rows in describe(batch)[0].items():
        columns[f"{name}_features"] = pa.LargeListArray.from_arrays(
            rows.offsets, rows.features
        )
        columns[f"{name}_values"] = pa.LargeListArray.from_arrays(
            rows.offsets, rows.values
        )
    return columns


def _aggregate_pseudo_labels(
    models: Broadcast, schedule: CoTrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum one partition's pseudo-label loss gradients and curvature bounds by target, receiving view and feature."""
    sums = {
        (target, view): np.zeros((2, dim))
        for target in models.value
        for view, dim in FEATURE_DIMENSIONS.items()
    }
    pseudo_label_counts = Counter()
    min_logit = _logit(schedule.confidence)
    for batch in batches:
        views, _ = describe(batch)
        for target, model in models.value.items():
            logits = model.view_logits(views)
            for view, other_view in _OTHER_VIEW.items():
                gain = np.sign(logits[other_view]) * (
                    logits[other_view] - model.base_logit
                )
                other_is_confident = (np.abs(logits[other_view]) >= min_logit) & (
                    gain >= math.log(schedule.evidence)
                )
                is_pseudo_labelled = other_is_confident & (
                    np.abs(logits[view]) < min_logit
                )
                rows, (gradient, curvature) = (
                    views[view].where(is_pseudo_labelled),
                    sums[target, view],
                )
                residuals = sigmoid(rows.dot(model.weights[view])) - (
                    logits[other_view][is_pseudo_labelled] > 0
                )
                rows.add_to(gradient, residuals)
                # Log loss curvature is at most 1/4, regardless of how the update is split across a row's features.
                rows.add_to(curvature, row_sums(rows.values, rows.offsets) / 4)
                pseudo_label_counts[target, view] += len(residuals)
    for (target, view), n_docs in (+pseudo_label_counts).items():
        gradient, curvature = sums[target, view]
        features = np.flatnonzero(curvature)
        yield {
            "target": pa.repeat(target, len(features)),
            "view": pa.repeat(view, len(features)),
            "feature": features,
            "slope": gradient[features],
            "curvature": curvature[features],
            "documents": (features == 0) * n_docs,
        }


def _score(models: Broadcast, batch: pa.RecordBatch) -> Columns:
    views, n_words = describe(batch)
    return {
        "n_words": n_words,
        **{
            f"{target}_score": model.chances(views)
            for target, model in models.value.items()
        },
    }
