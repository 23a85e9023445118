"""Extract hashed features for two views of a document: its text content and its page metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, xxhash64

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tillroll.llm.corpus import text_bytes
from tillroll.llm.logistic import SparseRows
from tillroll.llm.words import ALPHANUMERIC, Words, byte_class

# Number of features per view. Feature 0 is the intercept and is set for every document.
FEATURE_DIMENSIONS = {"content": 2**20, "metadata": 2**16}

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_LINE_FEED = byte_class(rb"\n")
_CHARACTER_CLASSES = tuple(
    map(
        byte_class,
        (rb"[A-Z]", rb"[0-9]", rb"[.,]", rb"[!?]", rb"[#-&*+/<->@\[-`{-~]", rb" "),
    )
)
# A term's weight saturates at a frequency of 1 / _FULL_DENSITY, and terms below a sixteenth of that are dropped.
# A document of any length therefore has at most 6,400 features.
_FULL_DENSITY, _FAINTEST = 400, 1 / 16
# Each page statistic is binned once per bin width, on a log2 scale.
_BIN_WIDTHS = (0.5, 1.5, 4.0)


def view_inputs(metadata_cols: tuple[str, ...]) -> dict[str, Column]:
    """Return the input columns for ``describe``. ``metadata_cols`` are crawl columns, such as the source or host."""
    hashes = [xxhash64(lit(name), col(name).cast("string")) for name in metadata_cols]
    return {"text": text_bytes(), "fields": array(*hashes).cast("array<long>")}


def describe(batch: pa.RecordBatch) -> tuple[dict[str, SparseRows], np.ndarray]:
    """Return each document's content and metadata features, and its word count."""
    words = Words(batch["text"], ALPHANUMERIC, fold_case=True)
    punctuation = Words(batch["text"], _PUNCTUATION)
    hashes = np.insert(
        words.hashes(),
        np.repeat(words.offsets[1:], punctuation.counts),
        punctuation.hashes(),
    )
    features, counts, offsets = distinct_per_row(
        _feature_indices(hashes, "content"), words.offsets + punctuation.offsets
    )
    doc_lengths = words.counts + punctuation.counts
    field_hashes = (
        batch["fields"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    )
    content = _extract_content_features(
        SparseRows(features, counts, offsets), doc_lengths
    )
    return {
        "content": content,
        "metadata": _extract_metadata_features(
            field_hashes, punctuation, doc_lengths, np.diff(offsets)
        ),
    }, words.counts


def _feature_indices(hashes: np.ndarray, view: str) -> np.ndarray:
    return np.maximum(
        (hashes & np.uint64(FEATURE_DIMENSIONS[view] - 1)).astype(np.int32), 1
    )


def _extract_content_features(
    counts: SparseRows, doc_lengths: np.ndarray
) -> SparseRows:
    """Compute the scaled and capped term frequency of each word and punctuation sequence."""
    weights = np.minimum(
        counts.values
        * _FULL_DENSITY
        / doc_lengths[offsets_to_row_indices(counts.offsets)],
        1,
    ).astype(np.float32)
    keep_mask = weights >= _FAINTEST
    offsets = lengths_to_offsets(row_sums(keep_mask, counts.offsets))
    features = np.insert(counts.features[keep_mask], offsets[:-1], 0)
    values = np.insert(weights[keep_mask], offsets[:-1], 1)
    return SparseRows(features, values, offsets + np.arange(len(offsets)))


def _extract_metadata_features(
    field_hashes: np.ndarray,
    pages: Words,
    doc_lengths: np.ndarray,
    distinct_counts: np.ndarray,
) -> SparseRows:
    """Build features from the crawl fields and the page's size and layout, ignoring which words it contains."""
    num_bytes = np.diff(pages.text_offsets)
    stats = [
        num_bytes,
        num_bytes / pages.count_bytes(_LINE_FEED),
        (doc_lengths + 1) / (distinct_counts + 1),
    ]
    stats += [
        pages.count_bytes(char_class) / num_bytes + 2**-9
        for char_class in _CHARACTER_CLASSES
    ]
    bins = np.concatenate([np.log2(stats) // width for width in _BIN_WIDTHS]).T.astype(
        np.int64, order="C"
    )
    bin_hashes = mix64(
        bins.view(np.uint64)
        + np.arange(1, bins.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    features = np.pad(
        _feature_indices(np.hstack([field_hashes, bin_hashes]), "metadata"),
        ((0, 0), (1, 0)),
    )
    offsets = np.arange(len(num_bytes) + 1) * features.shape[1]
    return SparseRows(features.ravel(), np.ones(features.size, np.float32), offsets)
