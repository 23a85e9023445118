"""Remove passages that already appear in an earlier document or earlier in the same document.

Each span of consecutive sentences is hashed, and the hashes are matched across the corpus. The first occurrence
of a span is kept, and the sentences in later occurrences are removed. Spans slide one sentence at a time, so long
passages are removed in full. Occurrences are shuffled by hash and ranked, which avoids generating pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, coalesce, col, collect_set, rank, when
from xxhash import xxh3_128_digest

from tillroll.llm.arrays import concat_ranges
from tillroll.llm.batches import Columns, map_batches, with_computed_columns
from tillroll.llm.corpus import (
    PassthroughColumns,
    document_key_columns,
    read_corpus,
    text_bytes,
)
from tillroll.llm.words import Words, byte_class, merge_spans, replace_spans
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import SALT_COLUMN, Salting, skew_join
from tillroll.storage.scratch import materialize, scratch_space

_STOP, _CLOSER, _LINE_FEED = map(byte_class, (rb"[.!?]", rb"""["')\]]""", rb"\n"))
# Chinese and Japanese sentence terminators, and the UTF-8 lead bytes of those scripts. Each character counts as a word.
_WIDE_STOPS = tuple(stop.encode() for stop in "。！？")
_UNSPACED = byte_class(rb"[\xE3-\xE9\xEF]")
# Span hashes are 96 bits wide because a large corpus has enough spans for 64-bit hashes to collide.
_SPAN_SCHEMA = (
    "fingerprint long, id_order long, start int, end int, span long, span_check int"
)


@dataclass(frozen=True)
class SpanConfig:
    """Settings for selecting the spans to compare. A sentence ends at a terminator before whitespace, or at a newline.

    A span needs at least ``sentences`` sentences and ``min_words`` words, since short phrases repeat naturally. Fewer
    sentences are allowed if they total ``long_words`` words. Longer sentences are split into segments of that length,
    aligned to the sentence end, so a passage is detected even if it was pasted mid-sentence.

    A window of ``sure_words`` words may have too few sentence boundaries to define a span. It then gets an anchor span
    of ``anchor_words`` words, starting at its minimum-hash word, so no exact repeat of ``sure_words`` words is missed.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25
    anchor_words: int = 40
    sure_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.long_words:
            raise ValueError(
                "A span needs a sentence and a word, and min_words can't exceed long_words."
            )
        if not 1 <= self.anchor_words <= self.sure_words:
            raise ValueError("anchor_words lies from 1 to sure_words.")

    def sentence_edges(self, words: Words) -> np.ndarray:
        """Return the index of each sentence's first word in the batch, followed by the total word count."""
        is_terminator = words.marks(_STOP)
        last_bytes = words.ends - 1
        is_boundary = np.append(
            True,
            is_terminator[last_bytes]
            | (words.marks(_CLOSER)[last_bytes] & is_terminator[last_bytes - 1]),
        )
        for word_idx in np.flatnonzero(words.marks(_UNSPACED)[words.starts]).tolist():
            is_boundary[word_idx + 1] = words.data.startswith(
                _WIDE_STOPS, words.starts[word_idx]
            )
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(words.marks(_LINE_FEED)))
        ] = True
        return np.flatnonzero(is_boundary)

    def spans(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of every span in the batch."""
        sentence_bounds = self.sentence_edges(words)
        starts, ends = self._sentence_spans(words, sentence_bounds)
        anchors = self._anchors(
            words,
            hashes,
            starts,
            sentence_bounds[np.searchsorted(sentence_bounds, ends)],
        )
        return np.append(starts, anchors), np.append(ends, anchors + self.anchor_words)

    def _sentence_spans(
        self, words: Words, sentence_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest spans starting and ending at each sentence. They cover longer spans, which need no hash."""
        n_splits = (np.diff(sentence_bounds) - 1) // self.long_words
        split_points = np.repeat(
            sentence_bounds[1:], n_splits
        ) - self.long_words * concat_ranges(np.ones_like(n_splits), n_splits)
        bounds = np.sort(np.append(sentence_bounds, split_points))
        indices = np.arange(len(bounds))
        text_bounds = np.searchsorted(bounds, words.offsets)
        thresholds = self.min_words, self.long_words
        min_words_idx, long_words_idx = (
            np.searchsorted(bounds, bounds + threshold) for threshold in thresholds
        )
        forward_ends = np.minimum(
            np.maximum(indices + self.sentences, min_words_idx), long_words_idx
        )
        min_words_idx, long_words_idx = (
            np.searchsorted(bounds, bounds - threshold, side="right") - 1
            for threshold in thresholds
        )
        backward_starts = np.maximum(
            np.minimum(indices - self.sentences, min_words_idx), long_words_idx
        )
        is_backward_only = (backward_starts >= 0) & (
            forward_ends[backward_starts] != indices
        )
        starts = np.append(indices[:-1], backward_starts[is_backward_only])
        ends = np.append(forward_ends[:-1], indices[is_backward_only])
        text_indices = np.searchsorted(text_bounds, starts, side="right") - 1
        is_within_text = ends <= text_bounds[text_indices + 1]
        return bounds[starts[is_within_text]], bounds[ends[is_within_text]]

    def _anchors(
        self,
        words: Words,
        hashes: np.ndarray,
        span_starts: np.ndarray,
        sentence_ends: np.ndarray,
    ) -> np.ndarray:
        """Winnow the windows that don't contain a span plus the word before it and the word after its last sentence.

        Each anchor depends only on its window, so all copies select the same one. See Schleimer et al., "Winnowing:
        local algorithms for document fingerprinting" (2003).
        """
        coverage_starts = np.clip(sentence_ends - self.sure_words + 1, 0, span_starts)
        n_words = len(hashes)
        span_counts = np.cumsum(
            np.bincount(coverage_starts, minlength=n_words)
            - np.bincount(span_starts, minlength=n_words)
        )
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.sure_words + 1, 0)
        )
        min_hash_idx = uncovered_starts = window_starts[span_counts[window_starts] == 0]
        for step in range(1, self.sure_words - self.anchor_words + 1):
            min_hash_idx = np.where(
                hashes[uncovered_starts + step] < hashes[min_hash_idx],
                uncovered_starts + step,
                min_hash_idx,
            )
        return np.unique(min_hash_idx)


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove the sentences in previously seen spans from ``text``, and count the removed words and characters.

    Spans are compared by their words, ignoring whitespace. Documents are ordered by id (nulls last), then by
    fingerprint. A sentence is removed with its trailing whitespace, and the remaining text is unchanged. Adds the
    columns ``n_removed_words`` and ``n_removed_chars``.

    Each input row is returned once with its other columns, even if its text becomes empty. Rows with the same id and
    text count as one document and get the same result. Null texts and texts too short for a span are unchanged,
    and long texts are searched in full. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs)
    keys = document_key_columns()
    keyed_docs = passthrough.beside({**keys, "bytes": text_bytes()})
    with scratch_space(docs.sparkSession) as checkpoint:
        spans = checkpoint(
            map_batches(
                keyed_docs.select(*keys, "bytes"),
                partial(_hash_spans, rule),
                _SPAN_SCHEMA,
            )
        )
        salting = Salting.measure(spans, "span")
        partial_flags = checkpoint(
            _flag_duplicate_spans(salting.deal(spans), SALT_COLUMN)
            .where(col("is_later") | salting.is_hot())
            .drop(SALT_COLUMN)
        )
        # Hot spans were ranked per salt bucket, so rank each bucket's first occurrence again globally.
        final_flags = _flag_duplicate_spans(
            partial_flags.where("NOT is_later").distinct()
        )
        duplicates = union_by_name(partial_flags, final_flags).where("is_later")
        removal_ranges = materialize(
            duplicates.groupBy(*keys).agg(
                collect_set(array("start", "end")).alias("cuts")
            ),
            "cuts",
        )
    joined = skew_join(
        keyed_docs.drop("bytes"),
        removal_ranges,
        "fingerprint",
        "left",
        also_on=["id_order"],
    )
    text_col = passthrough.neutral("text")
    inputs = {
        "bytes": when(col("cuts").isNotNull(), col(text_col).cast("binary")),
        "cuts": col("cuts"),
    }
    deduplicated = with_computed_columns(
        joined,
        inputs,
        _remove_spans_batch,
        "cut_text binary, n_removed_words long, n_removed_chars long",
    )
    deduplicated = deduplicated.withColumn(
        text_col, coalesce(col("cut_text").cast("string"), text_col)
    )
    return passthrough.restore(deduplicated, ["n_removed_words", "n_removed_chars"])


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus the removed word and character counts."""
    return remove_repeated_spans(read_corpus(spark, data_dir).select("doc_id", "text"))


def _flag_duplicate_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Flag all but the first occurrence of each span. Duplicate rows tie at the same offset and don't flag each other."""
    span_window = Window.partitionBy("span", "span_check", *partition_cols).orderBy(
        "id_order", "fingerprint", "start"
    )
    return spans.withColumn("is_later", rank().over(span_window) > 1)


def _hash_spans(rule: SpanConfig, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["bytes"], apart=_UNSPACED)
    hashes = words.hashes()
    starts, ends = rule.spans(words, hashes)
    text_indices, hashes = np.searchsorted(
        words.offsets, starts, side="right"
    ) - 1, memoryview(hashes)
    digests = [
        xxh3_128_digest(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    text_starts = words.text_offsets[text_indices]
    end_offsets = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_offsets[text_indices + 1] - 1,
    )
    return {
        "span": digest_halves[0::2],
        "span_check": digest_halves[1::2].astype(np.int32),
        **{key: batch[key].take(text_indices) for key in ("fingerprint", "id_order")},
        "start": words.starts[starts] - text_starts,
        "end": end_offsets - text_starts,
    }


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    texts = batch["bytes"].to_pylist()
    n_words = [0] * len(batch)
    n_chars = [0] * len(batch)
    for row_idx, text in enumerate(texts):
        if text is not None:
            removal_ranges = merge_spans(
                batch["cuts"][row_idx]
                .values.flatten()
                .to_numpy()
                .reshape(-1, 2)
                .tolist()
            )
            n_words[row_idx] = sum(
                len(text[start:end].split()) for start, end in removal_ranges
            )
            n_chars[row_idx] = sum(
                len(text[start:end].decode(errors="replace"))
                for start, end in removal_ranges
            )
            texts[row_idx] = replace_spans(text, removal_ranges, b"")
    return {"cut_text": texts, "n_removed_words": n_words, "n_removed_chars": n_chars}
