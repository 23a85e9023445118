"""Turn texts into the ids of a public vocabulary, asking the tokenizer only about words it hasn't just seen.

These tokenizers never join a word with the white space or punctuation after it. A text can therefore be cut at
those places and encoded fragment by fragment, with the same result. Most fragments are common words, so each
Python worker remembers the ids of a bounded number of them.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.batches import binary_array_from_offsets, flatten_binary_array
from tillroll.llm.words import byte_class

# Larger than other batches, because each is compared with all remembered fragments.
ENCODING_BATCH_BYTES = 4 * 2**20
_REMEMBERED_FRAGMENTS = 2**20
_MAX_CACHED_FRAGMENT_BYTES = 48
_FRAGMENTS_PER_CALL = 2048


def _byte_mask(pattern: bytes) -> np.ndarray:
    return np.frombuffer(byte_class(pattern), bool)


_SPACE_OR_PUNCTUATION = byte_class(rb"[ \n.,;:!?#$%&*]")
_SPACE = _byte_mask(rb"[ \n]")
_LETTER = _byte_mask(rb"[A-Za-z]")
_VISIBLE = _byte_mask(rb"[!-~]")
# After the lead byte C3, these make the accented Latin letters.
_LATIN_LEAD = 0xC3
_LATIN_LETTER = _byte_mask(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")
# Every white space character beyond ASCII has one of these as its last byte but one.
_MULTIBYTE_SPACE_MASK = _byte_mask(rb"[\x80\x81\x9A\xA0\xC2]")

# Steps of a tokenizer file that are known to treat fragments as they treat the whole text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """A file in a folder that every machine has, by default the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the vocabularies, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def id_type(path: str, end_id: int) -> str:
    """The narrowest numpy type that holds ``end_id`` and every id of a ``tokenizers`` file."""
    return (
        "<u2"
        if max(end_id, *Tokenizer.from_file(path).get_vocab().values()) < 2**16
        else "<u4"
    )


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """This process's encoder for a SentencePiece ``.model`` or a ``tokenizers`` JSON file."""
    return SentencePieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)


def encode_documents(
    texts: pa.Array, path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text followed by ``end_id``, and their offsets."""
    ids, offsets = load_encoder(path).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class Encoder(ABC):
    """Encodes batches of texts, and remembers the fragments that it met last."""

    def __init__(self, cuts_are_safe: bool):
        self._cuts_are_safe = cuts_are_safe
        self._fragments = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = lengths_to_offsets([])
        self._idle_batches = np.empty(0, np.int32)

    @abstractmethod
    def _tokenize(self, fragments: list[str]) -> list[list[int]]:
        """The library's ids for each fragment."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts, none of them null, and their offsets. No special tokens are added."""
        data, text_offsets = flatten_binary_array(texts)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[text_offsets] = True
        if self._cuts_are_safe:
            is_edge[_find_word_ends(data)] = True
        edges = np.flatnonzero(is_edge)
        fragments = binary_array_from_offsets(data, edges).dictionary_encode()
        entries = self._look_up(fragments.dictionary)
        used = fragments.indices.to_numpy()
        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts)[used]
        ids = self._ids[concat_ranges(starts[used], lengths)]
        self._forget(
            entries[
                pc.binary_length(fragments.dictionary).to_numpy()
                > _MAX_CACHED_FRAGMENT_BYTES
            ]
        )
        return ids, lengths_to_offsets(lengths)[np.searchsorted(edges, text_offsets)]

    def _look_up(self, distinct: pa.Array) -> np.ndarray:
        """Where each fragment is remembered, after the new ones have been added."""
        places = (
            pc.index_in(self._fragments, value_set=distinct).fill_null(-1).to_numpy()
        )
        met = np.flatnonzero(places >= 0)
        entries = np.full(len(distinct), -1)
        entries[places[met]] = met
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._fragments) + np.arange(len(new))
        self._remember(distinct.take(new))
        self._idle_batches += 1
        self._idle_batches[entries] = 0
        return entries

    def _remember(self, fragments: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            some = fragments.slice(start, _FRAGMENTS_PER_CALL).to_pylist()
            encoded = self._tokenize(
                [fragment.decode(errors="replace") for fragment in some]
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._offsets = np.append(
            self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
        )
        self._ids = np.concatenate(ids)
        self._idle_batches = np.append(
            self._idle_batches, np.zeros(len(fragments), np.int32)
        )

    def _forget(self, too_long: np.ndarray) -> None:
        """Drop the given entries and, once the memory is full, the quarter that has been idle longest."""
        is_full = len(self._fragments) > _REMEMBERED_FRAGMENTS
        if not is_full and not len(too_long):
            return
        stays = np.ones(len(self._fragments), bool)
        stays[too_long] = False
        if is_full:
            room = _REMEMBERED_FRAGMENTS * 3 // 4
            stays[np.argpartition(self._idle_batches, room)[room:]] = False
        lengths = np.diff(self._offsets)
        self._fragments, self._idle_batches = (
            self._fragments.filter(stays),
            self._idle_batches[stays],
        )
        self._ids, self._offsets = self._ids[
            np.repeat(stays, lengths)
        ], lengths_to_offsets(lengths[stays])


class JsonEncoder(Encoder):
    """A file of the ``tokenizers`` library. One with steps that might look across a cut is given whole texts."""

    def __init__(self, path: str):
        # A task has one core. The library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(_splits_at_word_ends(json.loads(self._tokenizer.to_str())))

    def _tokenize(self, fragments: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in self._tokenizer.encode_batch_fast(
                fragments, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """A SentencePiece model, without the space that it would put before a text.

    ``is_fallback`` marks the ids that stand for one byte of a character that the vocabulary lacks. Line breaks
    and tabs don't count as such.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._lead_in = len(self._model.encode("\n"))
        ids = range(self._model.vocab_size())
        self.is_fallback = np.array([self._model.is_byte(piece) for piece in ids])
        self.is_fallback[self._model.encode("\t\n\v\f\r")] = False
        pieces = [self._model.id_to_piece(piece).replace("▁", " ") for piece in ids]
        super().__init__(self._lead_in > 0 and _has_no_word_ends(pieces))

    def _tokenize(self, fragments: list[str]) -> list[list[int]]:
        # A line feed goes first and takes that space with it.
        encoded = self._model.encode(
            [f"\n{fragment}" for fragment in fragments], num_threads=1
        )
        return [ids[self._lead_in :] for ids in encoded]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """The places where white space follows a visible character, or punctuation follows a Latin letter."""
    places = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(_SPACE_OR_PUNCTUATION), bool)
    )
    before_last = data[places]
    last = data[1:][places]
    following = data[2:][places]
    visible = _VISIBLE[last] | ((last > 0x7F) & ~_MULTIBYTE_SPACE_MASK[before_last])
    letter = _LETTER[last] | ((before_last == _LATIN_LEAD) & _LATIN_LETTER[last])
    return places[letter | (visible & _SPACE[following])] + 2


def _has_no_word_ends(tokens: list[str]) -> bool:
    return not len(
        _find_word_ends(np.frombuffer("\t\t".join(["", *tokens]).encode(), np.uint8))
    )


def _splits_at_word_ends(settings: dict) -> bool:
    def steps(name: str, members: str) -> list[dict]:
        return settings[name].get(members, [settings[name]]) if settings[name] else []

    added = settings["added_tokens"]
    return (
        all(step in _LOCAL_NORMALIZERS for step in steps("normalizer", "normalizers"))
        and steps("pre_tokenizer", "pretokenizers") in _WORD_SPLITTERS
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and _has_no_word_ends([token["content"] for token in added])
    )
