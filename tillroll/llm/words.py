"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import AnyStr

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, row_sums
from tillroll.llm.batches import binary_array_from_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a character class to 1, and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# The first byte of every non-whitespace character.
WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """A batch of texts split into maximal runs of ``word_chars``, with A-Z lowercased if ``fold_case`` is set.

    ``data`` holds the texts, each followed by a newline, and text i starts at ``text_offsets[i]``. Word j is
    ``data[starts[j]:ends[j]]``, and text i contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    A three-byte character whose lead byte is in the byte class ``apart`` is treated as a separate word.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_chars: bytes = NOT_SPACE,
        fold_case: bool = False,
        apart: bytes = b"",
    ):
        self.texts: list[bytes] = texts.to_pylist()
        joined = b"\n".join([*self.texts, b""])
        self.data = joined.lower() if fold_case else joined
        self.text_offsets = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self._edges = np.flatnonzero(np.diff(self.marks(word_chars), prepend=False))
        if apart:
            self._set_apart(np.flatnonzero(self.marks(apart)), self.marks(word_chars))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def marks(self, char_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(char_class), bool)

    def count_bytes(self, char_class: bytes) -> np.ndarray:
        """Count the bytes of each text, including its trailing newline, that belong to a ``byte_class``."""
        return row_sums(self.marks(char_class), self.text_offsets)

    def spellings(self) -> pa.Array:
        words_and_gaps = binary_array_from_offsets(
            np.frombuffer(self.data, np.uint8), np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. All but very long words are read in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and the number of words remaining in its text.

        N-grams are ``width`` words long, truncated at the end of the text.
        """
        hashes = self.hashes()
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(len(hashes))
        ngram_hashes = hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes), remaining

    def _set_apart(self, char_starts: np.ndarray, in_word: np.ndarray) -> None:
        boundaries = np.union1d(
            char_starts, np.minimum(char_starts + 3, len(in_word) - 1)
        )
        boundaries = boundaries[in_word[boundaries] & in_word[boundaries - 1]]
        self._edges = np.sort(
            np.concatenate([self._edges, boundaries, boundaries]), kind="stable"
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent. Ends are exclusive."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(
    text: AnyStr, spans: Iterable[tuple[int, int]], replacement: AnyStr
) -> AnyStr:
    """Merge the spans and substitute ``replacement`` for each merged span of the text."""
    boundaries = [
        0,
        *(boundary for span in merge_spans(spans) for boundary in span),
        len(text),
    ]
    return replacement.join(
        text[start:end]
        for start, end in zip(boundaries[0::2], boundaries[1::2], strict=True)
    )
