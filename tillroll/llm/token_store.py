"""Store a corpus as token ids in compressed byte or bit planes, with random-access reads.

Each block of ids is transposed so that the least significant bytes (or bits) are contiguous, followed by the next
ones, and so on. With a frequency-ordered vocabulary the high planes are nearly constant, and zstandard compresses
each plane with its own statistics. A store is a directory containing:

    chunks/       one row per block of ids: its zstandard frames, a checksum, and the documents that overlap it
    index/        one row per chunk: its file, start offset, document id range and the size of each plane
    format.json   the layout, written last: a directory without it is incomplete

Frames are stored in plain Parquet, so Spark's commit protocol protects the files against executor loss on any file
system. Texts are shuffled once, range-partitioned into shards by id, and each task streams its shard into chunks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillroll.llm.batches import Columns, binary_array_from_offsets, map_partitions
from tillroll.llm.corpus import document_key_columns, read_corpus, text_bytes
from tillroll.llm.tokens import (
    ENCODING_BATCH_BYTES,
    encode_documents,
    id_type,
    vocabulary_path,
)
from tillroll.storage.files import Files
from tillroll.storage.scratch import scratch_folder

_CHUNK_SCHEMA = (
    "shard int, chunk long, n_ids int, crc32 long, min_doc_id long, max_doc_id long, plane_bytes array<int>, "
    "documents array<struct<doc_id: long, start: long, n_tokens: long>>, planes array<binary>"
)
# Small row groups let a reader fetch one chunk while skipping most adjacent chunks.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 * 2**20,
}


@dataclass(frozen=True)
class TokenLayout:
    """Storage layout for ids of NumPy dtype ``id_type``: blocks of ``block_ids`` ids as "byte" or "bit" ``planes``."""

    id_type: str
    planes: str = "byte"
    block_ids: int = 2**16
    level: int = 3

    def __post_init__(self):
        if self.planes not in ("byte", "bit") or self.block_ids < 1:
            raise ValueError(
                'Planes are "byte" or "bit", and a block holds at least one id.'
            )

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress the ids into one zstandard frame per plane, least significant first."""
        planes = ids.astype(self.id_type).view(np.uint8).reshape(len(ids), -1).T
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [zstandard.compress(plane.tobytes(), self.level) for plane in planes]

    def decompress(self, frames: list[bytes], n_ids: int) -> np.ndarray:
        planes = np.stack(
            [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
        )
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        ids = np.zeros(n_ids, "<u4")
        for byte_idx, plane in enumerate(planes):
            ids.view(np.uint8)[byte_idx::4] = plane
        return ids


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    planes: str = "byte",
    block_ids: int = 2**16,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in id order to the new directory ``path``.

    Null or empty text is stored as just the end id, and long texts span multiple chunks. Null ids sort last, and
    ties are broken by fingerprint. Duplicate rows are preserved. Other columns are ignored, and empty input
    produces a store with no chunks. Only the last block of a shard may be partial.
    """
    spark = docs.sparkSession
    layout = TokenLayout(id_type(vocabulary, end_id), planes, block_ids)
    # Break ties by input partition id, so even a heavily duplicated row can be split across shards.
    keys = {**document_key_columns(), "task": spark_partition_id()}
    sort_cols = ["id_order", "fingerprint", "task"]
    texts = docs.select(
        "doc_id",
        text_bytes().alias("text"),
        *(key.alias(name) for name, key in keys.items()),
    )
    sorted_texts = (
        texts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    chunks = map_partitions(
        sorted_texts,
        partial(_write_shard, vocabulary, end_id, layout),
        _CHUNK_SCHEMA,
        ENCODING_BATCH_BYTES,
    )
    chunks.write.options(**_CHUNK_WRITE_OPTIONS).parquet(f"{path}/chunks")

    entries = (
        _read_chunks(spark, path)
        .withColumn("file", col("_metadata.file_name"))
        .drop("documents", "planes")
    )
    # One row per shard, so bounded by the number of shuffle partitions.
    shard_sizes = entries.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shard_start = F.sum("ids").over(Window.orderBy("shard")) - col("ids")
    index = entries.join(
        broadcast(shard_sizes.select("shard", shard_start.alias("shard_start"))),
        "shard",
    )
    index.withColumn(
        "start", col("shard_start") + col("chunk") * block_ids
    ).write.parquet(f"{path}/index")
    Files(spark, path).create_text(f"{path}/format.json", json.dumps(asdict(layout)))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's chunk index. ``start`` is the chunk's global token offset."""
    return spark.read.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian uint32. ``doc_ids`` is an inclusive range filter that uses the index to prune
    chunks. A checksum mismatch raises an error. Only documents that span chunks are shuffled.
    """
    layout, index, chunks = (
        _read_layout(spark, path),
        read_index(spark, path),
        _read_chunks(spark, path),
    )
    if doc_ids:
        overlaps_range = (col("max_doc_id") >= doc_ids[0]) & (
            col("min_doc_id") <= doc_ids[1]
        )
        index = index.where(overlaps_range)
        chunks = chunks.where(_shard_file_filter(index) & overlaps_range)
    chunks = _with_shard_starts(chunks, index)

    schema = "doc_id long, start long, n_tokens long, chunk long, ids binary"
    complete_docs, segments = (
        map_partitions(chunks, partial(_read_document_segments, layout, entire), schema)
        for entire in (True, False)
    )
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY chunk)").alias("ids")
    documents = complete_docs.drop("chunk").unionByName(
        segments.groupBy("doc_id", "start", "n_tokens").agg(concatenated_ids)
    )
    return documents.where(col("doc_id").between(*doc_ids)) if doc_ids else documents


def read_positions(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids from offset ``start`` up to but excluding ``end``, ignoring document boundaries.

    This lets a training run resume mid-corpus. Each overlapping chunk produces one row of ``start`` and ``ids``,
    and no ids are shuffled. Offsets outside the store are ignored.
    """
    layout = _read_layout(spark, path)
    chunk_start = col("start")
    chunk_size = col("n_ids")
    index = read_index(spark, path).where(
        greatest(chunk_start, lit(start)) < least(chunk_start + chunk_size, lit(end))
    )
    # Literal chunk bounds allow predicate pushdown, so Parquet skips the other row groups in a shard's file.
    min_chunk, max_chunk = index.agg(F.min("chunk"), F.max("chunk")).first()
    chunks = _read_chunks(spark, path).where(
        _shard_file_filter(index) & col("chunk").between(min_chunk, max_chunk)
    )
    chunks = _with_shard_starts(chunks.drop("documents"), index)
    return map_partitions(
        chunks,
        partial(_read_position_ranges, layout, start, end),
        "start long, ids binary",
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back, and return a checksum of each document's token ids."""
    path = scratch_folder(spark, "tokens")
    write_tokens(
        read_corpus(spark, data_dir),
        path,
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_layout(spark: SparkSession, path: str) -> TokenLayout:
    return TokenLayout(
        **json.loads(Files(spark, path).read_text(f"{path}/format.json"))
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _shard_file_filter(index: DataFrame) -> Column:
    """Build a predicate that prunes the scan to the files listed in ``index``. Each shard has one file."""
    return col("_metadata.file_name").isin(
        [row.file for row in index.select("file").distinct().collect()]
    )


def _with_shard_starts(chunks: DataFrame, index: DataFrame) -> DataFrame:
    return chunks.join(
        broadcast(index.select("shard", "shard_start").distinct()), "shard"
    )


def _write_shard(
    vocabulary: str, end_id: int, layout: TokenLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk_idx, (ids, documents) in enumerate(
        _blocks(batches, vocabulary, end_id, layout.block_ids)
    ):
        frames, doc_ids = layout.compress(ids), [
            doc_id for doc_id, _, _ in documents if doc_id is not None
        ]
        chunk = {
            "shard": TaskContext.get().partitionId(),
            "chunk": chunk_idx,
            "n_ids": len(ids),
            "crc32": zlib.crc32(ids.astype("<u4")),
            "min_doc_id": min(doc_ids, default=None),
            "max_doc_id": max(doc_ids, default=None),
            "plane_bytes": [len(frame) for frame in frames],
            "documents": documents,
            "planes": frames,
        }
        yield {name: [value] for name, value in chunk.items()}


def _blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, block_ids: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield a shard's token blocks, each with the id, shard-relative offset and length of the documents it overlaps."""
    buffer, documents, n_emitted = np.empty(0, np.uint32), [], 0
    for batch in batches:
        ids, offsets = encode_documents(batch["text"], vocabulary, end_id)
        starts = offsets[:-1] + n_emitted + len(buffer)
        documents += zip(
            batch["doc_id"].to_pylist(),
            starts.tolist(),
            np.diff(offsets).tolist(),
            strict=True,
        )
        buffer = np.append(buffer, ids)
        while len(buffer) >= block_ids:
            n_emitted += block_ids
            yield buffer[:block_ids], [
                (doc_id, start, length)
                for doc_id, start, length in documents
                if start < n_emitted
            ]
            buffer = buffer[block_ids:]
            documents = [
                (doc_id, start, length)
                for doc_id, start, length in documents
                if start + length > n_emitted
            ]
    if len(buffer):
        yield buffer, documents


def _decode_and_verify_chunk(layout: TokenLayout, chunk: dict) -> np.ndarray:
    ids = layout.decompress(chunk["planes"], chunk["n_ids"])
    if zlib.crc32(ids) != chunk["crc32"]:
        raise ValueError(
            f"Chunk {chunk['chunk']} of shard {chunk['shard']} fails its checksum."
        )
    return ids


def _read_position_ranges(
    layout: TokenLayout, start: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        chunk_start = chunk["shard_start"] + chunk["chunk"] * layout.block_ids
        slice_start = max(start - chunk_start, 0)
        slice_end = min(end - chunk_start, chunk["n_ids"])
        if slice_start < slice_end:
            yield {
                "start": [chunk_start + slice_start],
                "ids": [
                    _decode_and_verify_chunk(layout, chunk)[
                        slice_start:slice_end
                    ].tobytes()
                ],
            }


def _read_document_segments(
    layout: TokenLayout, entire: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each chunk's complete documents if ``entire`` is true, otherwise its segments of multi-chunk documents."""
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        ids = _decode_and_verify_chunk(layout, chunk)
        doc_ids, starts, lengths = zip(
            *(document.values() for document in chunk["documents"]), strict=True
        )
        starts = np.array(starts)
        lengths = np.array(lengths)
        offsets = np.append(
            np.maximum(starts - chunk["chunk"] * layout.block_ids, 0), len(ids)
        )
        mask = (np.diff(offsets) == lengths) == entire
        yield {
            "doc_id": pa.array(doc_ids, pa.int64()).filter(mask),
            "start": starts[mask] + chunk["shard_start"],
            "n_tokens": lengths[mask],
            "chunk": np.full(mask.sum(), chunk["chunk"]),
            "ids": binary_array_from_offsets(ids, offsets).filter(mask),
        }
