"""Shingle sets, SuperMinHash signatures and exact Jaccard similarity checks.

See Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity estimation" (2017). Each element
generates a candidate value for every signature slot: a random fraction plus the slot's rank in a per-element random
permutation. Slot minima therefore tend to come from different elements, which lowers the variance. Once all of a
set's slots are filled, no later rank can produce a smaller value, so a long text needs only one step per shingle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillroll.llm.words import Words

_EMPTY_SLOT = np.iinfo(np.int64).max
# Each step draws 64 random bits. The low bits select the slot and the rest form the fraction.
_PICK_BITS = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    Signatures have ``bands`` LSH bands of ``rows`` slots. With the defaults, the probability that two sets share no
    band is below 3e-7 at exactly 85% similarity, and below 1e-4 at 80%.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    def __post_init__(self):
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The percentage lies from 1 to 100, and all sizes are positive."
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with their offsets."""
        words = Words(texts, fold_case=True)
        windows, _ = words.windows(self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles, _, offsets = distinct_per_row(
            windows[concat_ranges(words.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )
        return shingles, offsets

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each set."""
        signatures = compute_signatures(shingles, offsets, self.bands * self.rows).view(
            np.uint64
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def are_alike(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        shingles, offsets = self.shingle_sets(encoded.dictionary)
        sets = [shingles[start:end] for start, end in pairwise(offsets)]
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        intersection_sizes = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pairs.T
            ]
        )
        union_sizes = np.diff(offsets)[pairs].sum(axis=0) - intersection_sizes
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * union_sizes
        )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return a signature of ``n_slots`` values per set of hashed elements. Each step is vectorized across elements."""
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    set_indices = offsets_to_row_indices(offsets)
    rng_states = elements.copy()
    permutations = None
    has_empty_slots = np.diff(offsets) > 0
    for rank in range(n_slots):
        rng_states += GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = rank + (
            (random_bits.view(np.int64) & 2**_PICK_BITS - 1) * (n_slots - rank)
            >> _PICK_BITS
        )
        slots = (
            swap_indices
            if permutations is None
            else permutations.swap(rank, swap_indices)
        )
        candidates = (random_bits >> np.uint64(_PICK_BITS)).view(np.int64) + (
            rank << 64 - _PICK_BITS
        )
        np.minimum.at(signatures.ravel(), set_indices * n_slots + slots, candidates)

        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots].max(axis=1) == _EMPTY_SLOT
        )
        is_active = has_empty_slots[set_indices]
        set_indices = set_indices[is_active]
        rng_states = rng_states[is_active]
        if not len(set_indices):
            break
        if permutations is None:
            # Large sets fill every slot in the first step, so their elements never need a permutation.
            permutations = _Permutations(len(set_indices), n_slots)
            permutations.swap(rank, swap_indices[is_active])
        else:
            permutations.keep(is_active)
    return signatures


class _Permutations:
    """A batch of Fisher-Yates shuffles of the slots, advanced one step at a time."""

    def __init__(self, count: int, n_slots: int):
        self._table = np.tile(
            np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), count
        )
        self._lines = np.arange(count) * n_slots

    def swap(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Swap positions ``rank`` and ``swap_indices`` in each permutation, and return the slots selected for that rank."""
        flat_indices = self._lines + swap_indices
        selected_slots = self._table[flat_indices]
        self._table[flat_indices] = self._table[self._lines + rank]
        return selected_slots

    def keep(self, mask: np.ndarray) -> None:
        self._lines = self._lines[mask]
