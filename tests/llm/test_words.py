"""Tests for word splitting, hashing and tokenization against regular expressions and reference tokenizers."""

from __future__ import annotations

import json
import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text
from tillroll.llm import tokens
from tillroll.llm.tokens import JsonEncoder, SentencePieceEncoder, vocabulary_path
from tillroll.llm.words import ALPHANUMERIC, NOT_SPACE, Words, replace_spans

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'#<1aZé×́Σİ漢𝒳\x00\x1c\x85\xa0    　",
    "'s",
    "  ",
    "<|endoftext|>",
]
_TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from([*_EDGE_CASE_FRAGMENTS, " the", "x" * 15]), max_size=24
    ).map("".join),
    max_size=12,
)
_HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array(["skipped", *texts]).cast(pa.binary()).slice(1)


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(to_binary_array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize(
    ("letters", "pattern"),
    [
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["not_space", "alphanumeric"],
)
@_HYPOTHESIS_SETTINGS
@given(_TEXTS_STRATEGY)
def test_words_match_regex_and_hash_without_collisions(letters, pattern, texts):
    words = Words(to_binary_array(texts), letters, fold_case=True)
    expected = [re.findall(pattern, text.encode().lower().decode()) for text in texts]
    decoded_words = [word.decode() for word in words.spellings().to_pylist()]
    assert [
        decoded_words[start:end] for start, end in pairwise(words.offsets)
    ] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(decoded_words))
        == len(set(zip(hashes, decoded_words, strict=True)))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_fragment_encoding_matches_full_text_encoding(name):
    encoder = JsonEncoder(vocabulary_path(name))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))

    @_HYPOTHESIS_SETTINGS
    @given(_TEXTS_STRATEGY)
    def assert_matches_tokenizer(texts):
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_sentencepiece_fragment_encoding_matches_full_text_encoding():
    path = vocabulary_path("piece_bpe_32k.model")
    encoder = SentencePieceEncoder(path)
    tokenizer = SentencePieceProcessor(model_file=path)

    @_HYPOTHESIS_SETTINGS
    @given(_TEXTS_STRATEGY)
    def assert_matches_tokenizer(texts):
        assert encode_texts(encoder, [f" {text}" for text in texts if text]) == [
            tokenizer.encode(t) for t in texts if t
        ]

    assert_matches_tokenizer()


def test_encoding_stays_correct_after_fragment_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 100)
    path = vocabulary_path("byte_bpe_50k.json")
    encoder = JsonEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for seed in range(12):
        text = generate_text(30 * seed, seed) + " " + "y" * 90
        assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]
        assert len(encoder._fragments) <= 100


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "one, two.\nthree"
    assert encode_texts(JsonEncoder(str(path)), [text]) == [
        Tokenizer.from_file(str(path)).encode(text).ids
    ]


def test_overlapping_or_adjacent_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(6, 7), (1, 3), (2, 4), (7, 10)], "_") == "0_45_"
    )
