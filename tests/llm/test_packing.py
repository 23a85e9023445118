"""Test that packed sequences contain every token exactly once, have no gaps and group similar documents."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    read_rows,
    get_sample_dir,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tillroll.llm.corpus import read_corpus
from tillroll.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_by_hilbert_order,
    packed_pieces,
)
from tillroll.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_fill_sequences_and_reconstruct_documents(corpus, vocabulary):
    pieces = (
        pack_by_hilbert_order(read_corpus(*corpus), vocabulary, 0)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, reconstructed = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and 0 < piece.length <= 1024 - piece.offset
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0])
        for doc_id, text in read_rows(corpus[1])
    ]
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert all(
        previous.curve_key <= current.curve_key
        for previous, current in pairwise(pieces)
    )
    checksums = packed_pieces(*corpus).select("sequence_id", "offset", "ids_crc32")
    assert collect_sorted_rows(checksums) == [
        (piece.sequence_id, piece.offset, zlib.crc32(piece.ids)) for piece in pieces
    ]


def test_adjacent_documents_mostly_share_a_language(spark):
    languages = dict(read_rows(get_sample_dir(), columns=("doc_id", "lang")))
    first_pieces = (
        packed_pieces(spark, get_sample_dir())
        .where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    # With random ordering, about 40% of adjacent documents would share a language.
    assert (
        np.mean(
            [
                languages[a.doc_id] == languages[b.doc_id]
                for a, b in pairwise(first_pieces)
            ]
        )
        > 0.85
    )


def test_packing_is_independent_of_partitioning_and_extra_columns(
    spark, as_if_large, vocabulary
):
    texts = [(i % 20, generate_text(i % 20, i % 10)) for i in range(60)]
    expected_df = pack_by_hilbert_order(
        create_docs_df(spark, texts).coalesce(1), vocabulary, 0, 16
    )
    extra_columns_df = with_extra_columns(
        create_docs_df(as_if_large, texts[::-1]), "ids", "place", "range", "offset"
    )
    assert collect_sorted_rows(
        pack_by_hilbert_order(extra_columns_df, vocabulary, 0, 16)
    ) == collect_sorted_rows(expected_df)


def test_duplicate_rows_do_not_cause_partition_skew(as_if_large, vocabulary):
    pieces = pack_by_hilbert_order(
        create_docs_df(as_if_large, [(1, "same")] * 400), vocabulary, 0
    )
    sizes = [
        count
        for _, count in pieces.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 400 and max(sizes) < 150


def test_sequences_are_padded_and_support_end_id_over_16_bits(spark, vocabulary):
    pieces = pack_by_hilbert_order(
        create_docs_df(spark, [(1, "a b"), (2, "a b")]),
        vocabulary,
        70_000,
        sequence_length=4,
    )
    sequences = sorted(
        assemble_sequences(pieces, pad_id=9, sequence_length=4).collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), *row[2:]) for row in sequences
    ] == [
        ([64, 275, 70_000, 64], 4, [1, 2], [0, 3]),
        ([275, 70_000, 9, 9], 2, [2], [0]),
    ]
