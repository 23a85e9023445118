"""Round-trip tests for the token store, covering full and range reads."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import sort_rows
from tillroll.llm.token_store import (
    TokenLayout,
    read_index,
    read_positions,
    read_tokens,
    stored_token_checksums,
    write_tokens,
)
from tillroll.llm.tokens import vocabulary_path

TEXTS = [(doc_id, generate_text(doc_id * 7 % 90, doc_id)) for doc_id in range(60)]


def reference_token_ids(texts: list[tuple]) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 1], "<u4").tobytes())
        for doc_id, text in texts
    ]


def write(spark, output_dir, planes: str = "byte") -> str:
    docs_df = with_extra_columns(create_docs_df(spark, TEXTS), "task", "shard", "chunk")
    write_tokens(
        docs_df,
        str(output_dir / "store"),
        vocabulary_path("word_bpe_49k.json"),
        1,
        planes,
        block_ids=50,
    )
    return str(output_dir / "store")


@pytest.mark.parametrize(
    ("id_type", "planes", "count"),
    [("<u2", "byte", 2), ("<u2", "bit", 16), ("<u4", "bit", 32)],
)
@pytest.mark.parametrize("length", [1, 8, 1001])
def test_block_round_trips_through_plane_compression(id_type, planes, count, length):
    ids = np.random.default_rng(length).integers(
        np.iinfo(id_type).max, size=length, endpoint=True
    )
    frames = TokenLayout(id_type, planes).compress(ids)
    assert (
        len(frames) == count
        and (TokenLayout(id_type, planes).decompress(frames, length) == ids).all()
    )


def test_planes_compress_better_than_interleaved_bytes():
    ids = np.random.default_rng(0).geometric(0.002, 2**16).astype("<u2")
    assert sum(map(len, TokenLayout("<u2").compress(ids))) < 0.95 * len(
        zstandard.compress(ids.tobytes())
    )


def test_all_documents_round_trip_in_doc_id_order(corpus):
    rows = stored_token_checksums(*corpus).orderBy("start").collect()
    expected = [
        (doc_id, len(ids) // 4, zlib.crc32(ids))
        for doc_id, ids in reference_token_ids(read_rows(corpus[1]))
    ]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == sort_rows(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_multi_chunk_documents_are_reassembled_and_index_is_contiguous(
    as_if_large, tmp_path, planes
):
    path = write(as_if_large, tmp_path, planes)
    assert sorted(
        (row.doc_id, row.ids) for row in read_tokens(as_if_large, path).collect()
    ) == reference_token_ids(TEXTS)
    index = read_index(as_if_large, path).orderBy("start").collect()
    assert [row.start for row in index] == [0, *accumulate(row.n_ids for row in index)][
        :-1
    ]
    assert (
        sum(row.n_ids != 50 for row in index) <= len({row.file for row in index}) == 4
    )


def test_position_range_matches_token_stream_slice(as_if_large, tmp_path):
    path = write(as_if_large, tmp_path)
    stream = b"".join(ids for _, ids in reference_token_ids(TEXTS))
    token_count = len(stream) // 4
    for start, end in (
        (0, token_count + 9),
        (50, 100),
        (57, 58),
        (149, token_count - 77),
        (60, 60),
        (token_count, token_count + 5),
    ):
        rows = sorted(read_positions(as_if_large, path, start, end).collect())
        assert b"".join(row.ids for row in rows) == stream[4 * start : 4 * end]
        assert all(
            row.ids and stream.startswith(row.ids, 4 * row.start) for row in rows
        )


def test_range_reads_skip_unrelated_chunks_and_full_scans_detect_corruption(
    as_if_large, tmp_path
):
    path = write(as_if_large, tmp_path)
    last_file = (
        tmp_path
        / "store"
        / "chunks"
        / read_index(as_if_large, path).where("max_doc_id = 59").first().file
    )
    # Corrupt the last file's chunk checksums, and delete its .crc sidecar so the file system's check doesn't fail first.
    chunks = pq.read_table(last_file)
    pq.write_table(
        chunks.set_column(3, "crc32", pa.array([0] * len(chunks))), last_file
    )
    last_file.with_name(f".{last_file.name}.crc").unlink()
    range_rows = read_tokens(as_if_large, path, doc_ids=(10, 20)).collect()
    assert sorted((row.doc_id, row.ids) for row in range_rows) == reference_token_ids(
        TEXTS[10:21]
    )
    assert len(read_positions(as_if_large, path, 0, 100).collect()) == 2
    for full_scan_df in (
        read_tokens(as_if_large, path),
        read_positions(as_if_large, path, 0, 10**6),
    ):
        with pytest.raises(Exception, match="fails its checksum"):
            full_scan_df.collect()
