"""Prefilter a corpus for passages that may share an n-gram (word window) with a benchmark item.

All n-grams go into a fixed-size Bloom filter, however large the benchmark. There are no false negatives; a fuller
filter only passes more false positives on to the exact search. Each n-gram sets a few bits of one 64-bit block, so a
lookup takes one memory access (Putze et al., "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tillroll.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices
from tillroll.llm.batches import Columns, map_batches, map_partitions
from tillroll.llm.words import ALPHANUMERIC, Words
from tillroll.storage.scratch import materialize

# 40 MB in total. Short items are rare but need one lookup per width, so they get a separate, sparser range of blocks.
_FULL_CELLS = 2**22
_SHORT_CELLS = 2**20
_BITS_PER_WINDOW = 6


def find_candidate_passages(
    texts: DataFrame, benchmark_items: DataFrame, window: int, item_share: float
) -> DataFrame:
    """Scan ``fingerprint``, ``id_order`` and ``bytes`` once, and materialize the candidate passages.

    ``before`` is the number of words preceding a passage. A passage extends ``window`` words back from the end of
    every candidate n-gram, so no match is truncated.
    """
    entries = map_partitions(
        benchmark_items,
        partial(_build_window_filter, window, item_share),
        "width int, cell int, bits long",
    )
    widths = {row.width for row in entries.select("width").distinct().collect()}
    block_masks = entries.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(_FULL_CELLS + _SHORT_CELLS, np.int64)
    bloom_filter[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()

    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    schema = "fingerprint long, id_order long, before long, bytes binary"
    passages = materialize(
        map_batches(
            texts,
            partial(_extract_candidates, broadcast_filter, widths, window),
            schema,
        ),
        "passages",
    )
    broadcast_filter.destroy()
    return passages


def _hash_windows(
    words: Words, widths: Collection[int], window: int
) -> Iterator[tuple]:
    """Yield each width with the start positions, Bloom filter block indices and bitmasks of its n-grams."""
    hashes = words.hashes()
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
    rolling_hashes = np.zeros_like(hashes)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = hashes[width - 1 :]
        rolling_hashes = (
            rolling_hashes[: len(last_word_hashes)] * GOLDEN_GAMMA + last_word_hashes
        )
        if width in widths:
            starts = np.flatnonzero(remaining >= width)
            keys = mix64(rolling_hashes[starts]).view(np.int64)
            masks = np.bitwise_or.reduce(
                [1 << (keys >> 6 * bit & 63) for bit in range(_BITS_PER_WINDOW)]
            )
            first_block, num_blocks = (
                (0, _FULL_CELLS) if width == window else (_FULL_CELLS, _SHORT_CELLS)
            )
            yield width, starts, first_block + (
                keys >> 6 * _BITS_PER_WINDOW
            ) % num_blocks, masks


def _build_window_filter(
    window: int, item_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        words = Words(batch["text"], ALPHANUMERIC, fold_case=True)
        widths = np.repeat(
            np.minimum(window, np.ceil(item_share * words.counts)).astype(int),
            words.counts,
        )
        for width, starts, blocks, masks in _hash_windows(
            words, np.unique(widths).tolist(), window
        ):
            is_item_width = widths[starts] == width
            yield {
                "width": np.full(is_item_width.sum(), width),
                "cell": blocks[is_item_width],
                "bits": masks[is_item_width],
            }


def _extract_candidates(
    filled: Broadcast, widths: Collection[int], window: int, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["bytes"], ALPHANUMERIC, fold_case=True)
    text_indices = offsets_to_row_indices(words.offsets)
    coverage_deltas = np.zeros(len(text_indices) + 1, np.int64)
    for width, starts, blocks, masks in _hash_windows(words, widths, window):
        hits = starts[filled.value[blocks] & masks == masks]
        np.add.at(
            coverage_deltas,
            np.maximum(hits + width - window, words.offsets[text_indices[hits]]),
            1,
        )
        coverage_deltas[hits + width] -= 1
    # Label each word with its text index if it is inside a passage, and -1 otherwise.
    labels = np.where(np.cumsum(coverage_deltas)[:-1] > 0, text_indices, -1)
    first_words = np.flatnonzero((labels >= 0) & (np.diff(labels, prepend=-1) != 0))
    last_words = np.flatnonzero((labels >= 0) & (np.diff(labels, append=-1) != 0))
    return {
        **{
            key: batch[key].take(text_indices[first_words])
            for key in ("fingerprint", "id_order")
        },
        "before": first_words - words.offsets[text_indices[first_words]],
        "bytes": [
            words.data[start:end]
            for start, end in zip(
                words.starts[first_words], words.ends[last_words], strict=True
            )
        ],
    }
