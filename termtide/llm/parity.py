"""Shingle sets, and the parity sketches that bound their symmetric difference.

Each shingle flips the bit at its hash in a 2^64-bit sketch, so the Hamming distance between two
sketches is at most the size of the sets' symmetric difference. The sketch has two compact forms.
For candidate generation, it is split into segments that are each XOR-reduced to a join key: sets
that differ in d shingles match on all but at most d segments. For candidate filtering, it is
XOR-folded to a few bits per shingle and compared by Hamming distance.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termtide.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from termtide.llm.pretokens import byte_class, word_hashes

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = ~byte_class(b" \t\n\v\f\r")
_FIRST_BAND = 7
_FOLDED_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``n_words`` words has one shingle, and a text with no words has none.
    """
    data = Ragged.from_binary(texts)
    words = word_hashes(Ragged(_LOWER.take(data.values), data.offsets), _IN_WORD)
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n_words), 0)
    hashes = np.zeros(max(len(padded) - n_words, 0), np.uint64)
    for position in range(n_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    hashes = mix64(hashes)
    counts = np.maximum(words.lengths() - n_words + 1, words.lengths() > 0)
    starts = words.offsets[:-1] + n_words * np.arange(len(counts))
    rows = [
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]
    sorted_hashes = np.concatenate([hashes[:0], *rows])
    offsets = lengths_to_offsets(counts)
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first)
    return Ragged(sorted_hashes[unique_idx[:-1]], np.searchsorted(unique_idx, offsets))


class Sketches(NamedTuple):
    """One entry per set and size band: the set's row index, the band and its segment keys.

    A set shares at least ``need`` of these keys with each of its near-duplicates in the band.
    """

    rows: np.ndarray
    bands: np.ndarray
    need: np.ndarray
    keys: Ragged


@dataclass(frozen=True)
class Similarity:
    """The shingle size in words and the Jaccard similarity threshold for near-duplicates."""

    n_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.n_words < 1 or not Fraction(1, 2) < self.threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 1/2 and at most 1"
            )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that meets the threshold for these set sizes."""
        num, den = self.threshold.as_integer_ratio()
        return (size + other_size) * (den - num) // (den + num)

    def linked(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two sorted sets meet the similarity threshold."""
        difference = len(np.setxor1d(first, second, assume_unique=True))
        return difference <= self.max_difference(len(first), len(second))

    def sketches(self, sets: Ragged) -> Sketches:
        """Compute the segment keys of every non-empty set.

        Band b covers the sizes below 2^b that no earlier band covers. A pair is compared in the
        band of its smaller set, so a set is also added to the previous band if it could have a
        match there.
        """
        num, den = self.threshold.as_integer_ratio()
        sizes = sets.lengths()
        set_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * num // den))
        nonempty = np.flatnonzero(sizes)
        replicas = np.flatnonzero(min_band < set_band)
        rows = np.append(nonempty, replicas)
        bands = np.append(set_band[nonempty], min_band[replicas])
        max_match_size = np.where(
            bands < set_band[rows], (1 << bands) - 1, sizes[rows] * den // num
        )
        max_diff = self.max_difference(sizes[rows], max_match_size)

        # Use enough segments that a set almost always has more than max_diff non-empty ones.
        segment_bits = bands - 2 + (-(-den // (2 * num - den)) - 1).bit_length()
        shingles = Ragged.from_binary(sets.to_binary().take(rows), np.uint64)
        entry = shingles.row_numbers()
        segments = run_offsets(
            entry, shingles.values >> (64 - segment_bits).astype("u8")[entry]
        )
        parity = np.bitwise_xor.reduceat(shingles.values, segments[:-1])
        keys = Ragged(
            mix64(parity + bands.astype(np.uint64)[entry[segments[:-1]]]),
            np.searchsorted(segments, shingles.offsets),
        )
        # Sparser sets may match only on empty segments, so they get a per-band fallback key.
        sparse = keys.lengths() <= max_diff
        values = np.insert(
            keys.values, keys.offsets[1:][sparse], mix64(bands[sparse].astype("u8"))
        )
        keys = Ragged(values, lengths_to_offsets(keys.lengths() + sparse))
        return Sketches(rows, bands, np.maximum(keys.lengths() - max_diff, 1), keys)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1], _FIRST_BAND).astype(np.int64)


def fold_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return a set's parity sketch, XOR-folded to the bit width of a band."""
    width = _FOLDED_BITS_PER_SHINGLE << band
    bits = np.zeros(width, np.uint8)
    np.add.at(bits, (shingles % np.uint64(width)).view(np.int64), np.uint8(1))
    return np.packbits(bits & 1).view(np.uint64)


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from a folded sketch to each row of ``candidates``."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)
