"""Pack similar documents into the same training sequences by sorting them along a Hilbert curve.

Each document's tokens are feature-hashed into a count vector, which is randomly projected to a few dimensions.
The Hilbert curve preserves locality, so sorting by Hilbert index groups similar documents without a
nearest-neighbour search. The sorted corpus forms one stream of token ids, split into fixed-length sequences.

Texts are tokenized once and their token ids are shuffled once. The result doesn't depend on the partitioning.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    unhex,
)

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillroll.llm.batches import (
    Columns,
    binary_array_from_offsets,
    flatten_binary_array,
    map_batches,
    map_partitions,
    with_computed_columns,
)
from tillroll.llm.corpus import document_key_columns, read_corpus, text_bytes
from tillroll.llm.tokens import (
    ENCODING_BATCH_BYTES,
    encode_documents,
    id_type,
    vocabulary_path,
)
from tillroll.operators.sizes import get_shuffle_partitions
from tillroll.storage.scratch import materialize

_NUM_BUCKETS = 512
_KEY_BITS = 62
# Long documents cluster on the curve, so range bounds are weighted: each document adds one row per this many tokens.
_TOKENS_PER_VOTE = 1024
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of ``bits``-bit coordinates.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code. Decode it by XORing each bit with the previous key bit.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return each document's Hilbert index, which depends only on its own token ids."""
    n_docs = len(offsets) - 1
    bits = min(_KEY_BITS // dimensions, 16)
    token_to_bucket = (
        mix64(np.arange(token_ids.max() + 1, dtype=np.uint64) + GOLDEN_GAMMA)
        % np.uint64(_NUM_BUCKETS)
    ).astype(np.int16)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * _NUM_BUCKETS + token_to_bucket[token_ids],
        minlength=n_docs * _NUM_BUCKETS,
    )
    vectors = counts.reshape(n_docs, _NUM_BUCKETS)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sign_bits = mix64(
        np.arange(1, _NUM_BUCKETS * dimensions + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) >> np.uint64(63)
    projections = np.einsum(
        "db,ab->da", vectors, sign_bits.reshape(dimensions, _NUM_BUCKETS) * 2.0 - 1
    )
    # The projections are roughly standard normal, so tanh spreads them across the grid.
    return hilbert_keys(
        ((np.tanh(projections) + 1) / 2 * (2**bits - 1)).astype(np.int64), bits
    )


def pack_by_hilbert_order(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    sequence_length: int = 1024,
    dimensions: int = 6,
) -> DataFrame:
    """Split documents, each followed by ``end_id``, into pieces that completely fill every sequence but the last.

    A piece is ``length`` token ids from position ``start`` of a document with ``doc_tokens`` tokens, placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` holds them as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``, and long text spans multiple sequences. Ties on ``curve_key`` are
    broken by id (nulls last), then by fingerprint. Duplicate rows are packed once per occurrence. Other columns
    are ignored, and empty input gives empty output.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"Sequences need a positive length, and the curve 1 to {_KEY_BITS} dimensions."
        )
    stored_as = id_type(vocabulary, end_id)
    encoded = map_batches(
        docs.select(
            "doc_id",
            text_bytes().alias("text"),
            *(key.alias(name) for name, key in document_key_columns().items()),
        ),
        partial(_encode_batch, vocabulary, end_id, stored_as, dimensions),
        "doc_id long, curve_key long, place binary, doc_tokens long, ids binary",
        ENCODING_BATCH_BYTES,
    )
    # Append a materialized row id so that even duplicate rows can be split across range partitions.
    sort_key = concat("place", unhex(F.hex(monotonically_increasing_id())))
    encoded = materialize(encoded.withColumn("place", sort_key), "encoded")
    bounds, range_starts = _compute_range_bounds(encoded)
    with_range = with_computed_columns(
        encoded, {"place": col("place")}, partial(_assign_ranges, bounds), "range int"
    )
    sorted_docs = with_range.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("place")
    return map_partitions(
        sorted_docs,
        partial(_split_into_pieces, range_starts, stored_as, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` (encoded as in a piece), ``n_tokens`` and document offsets."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, 4 * sequence_length, lit(struct.pack("<I", pad_id))).alias(
            "ids"
        ),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and return every piece with a checksum of its token ids."""
    vocabulary = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_by_hilbert_order(read_corpus(spark, data_dir), vocabulary, end_id=0)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _encode_batch(
    vocabulary: str, end_id: int, stored_as: str, dimensions: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encode_documents(batch["text"], vocabulary, end_id)
    curve_keys = compute_curve_keys(token_ids, offsets, dimensions)
    sort_fields = np.stack(
        [curve_keys, batch["id_order"].to_numpy(), batch["fingerprint"].to_numpy()],
        axis=1,
    )
    # Encode as big-endian with the sign bit flipped, so that lexicographic order matches numeric order.
    sort_keys = (sort_fields.view(np.uint64) ^ np.uint64(2**63)).astype(">u8")
    return {
        "doc_id": batch["doc_id"],
        "curve_key": curve_keys,
        "place": [sort_key.tobytes() for sort_key in sort_keys],
        "doc_tokens": np.diff(offsets),
        "ids": binary_array_from_offsets(token_ids.astype(stored_as), offsets),
    }


def _compute_range_bounds(encoded: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Return range partition bounds that roughly balance token counts, and each range's starting token offset."""
    tokens_remaining = sequence("doc_tokens", lit(1), lit(-_TOKENS_PER_VOTE))
    weighted_keys = encoded.select("place", explode(tokens_remaining).alias("left"))
    # Collects one row per range, so the result is bounded by the number of shuffle partitions.
    ranges = sorted(
        weighted_keys.repartitionByRange(
            get_shuffle_partitions(encoded.sparkSession), "place"
        )
        .groupBy(spark_partition_id())
        .agg(
            F.min("place").alias("first"),
            F.sum(least("left", lit(_TOKENS_PER_VOTE))).alias("tokens"),
        )
        .collect()
    )
    return [row.first for row in ranges[1:]], lengths_to_offsets(
        [row.tokens for row in ranges]
    )


def _assign_ranges(bounds: list[bytes], batch: pa.RecordBatch) -> Columns:
    return {
        "range": [
            bisect_right(bounds, sort_key) for sort_key in batch["place"].to_pylist()
        ]
    }


def _split_into_pieces(
    range_starts: np.ndarray,
    stored_as: str,
    sequence_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Split one sorted range partition at document and sequence boundaries."""
    tokens_processed = 0
    for batch in batches:
        data, byte_offsets = flatten_binary_array(batch["ids"])
        token_ids = data.view(stored_as)
        offsets = byte_offsets // token_ids.itemsize
        batch_start = range_starts[batch["range"][0].as_py()] + tokens_processed
        boundaries = np.union1d(
            offsets,
            np.arange(-batch_start % sequence_length, len(token_ids), sequence_length),
        )
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        sequence_ids, sequence_offsets = np.divmod(
            batch_start + boundaries[:-1], sequence_length
        )
        yield {
            **{
                name: batch[name].take(row_indices)
                for name in ("doc_id", "doc_tokens", "curve_key")
            },
            "start": boundaries[:-1] - offsets[row_indices],
            "length": np.diff(boundaries),
            "ids": binary_array_from_offsets(token_ids.astype("<u4"), boundaries),
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
        }
        tokens_processed += len(token_ids)
