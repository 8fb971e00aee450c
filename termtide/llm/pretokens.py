"""Pre-tokenization utilities that run expensive work once per distinct pre-token."""

import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from termtide.llm.arrays import KeyIndex, Ragged, bounded_slices, mix64

CACHE_BYTES = 80 << 20

_CACHED_KEY_BYTES = 32
# Per-entry overhead: key, hash, slots and offset. Excludes the cached result.
_ENTRY_BYTES = _CACHED_KEY_BYTES + 32
_MISS_BYTES = 1 << 17


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: the distinct pre-tokens and each text's indices into them."""

    distinct: pa.Array
    texts: Ragged

    @classmethod
    def cut(cls, texts: Ragged, split_mask: np.ndarray) -> "PreTokens":
        """Split before each byte marked in ``split_mask`` and between texts, keeping all bytes."""
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        offsets = np.flatnonzero(split_mask)
        encoded = Ragged(texts.values, offsets).to_binary().dictionary_encode()
        indices = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(offsets, texts.offsets)
        )
        return cls(encoded.dictionary, indices)

    def spread(self, values: np.ndarray) -> Ragged:
        """Map each text's pre-tokens to their values, given one value per distinct pre-token."""
        return Ragged(values.take(self.texts.values, axis=0), self.texts.offsets)

    def joined(self, values: pa.Array, dtype: type | str) -> Ragged:
        """Concatenate the packed values of each text's pre-tokens."""
        parts = Ragged.from_binary(values.take(self.texts.values), dtype)
        return Ragged(parts.values, parts.offsets[self.texts.offsets])


def word_hashes(texts: Ragged, class_table: np.ndarray) -> Ragged:
    """Compute a 64-bit hash for each run of bytes in the same class, skipping class 0.

    ``class_table`` maps each of the 256 byte values to its class.
    """
    classes = class_table.take(texts.values)
    split_mask = np.ones(len(classes) + 1, bool)
    split_mask[1:-1] = classes[1:] != classes[:-1]
    split_mask[texts.offsets] = True
    offsets = np.flatnonzero(split_mask)
    word_runs = np.flatnonzero(classes[offsets[:-1]])
    words = (
        Ragged(texts.values, offsets).to_binary().take(word_runs).dictionary_encode()
    )
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return Ragged(
        hashes[words.indices.to_numpy()],
        np.searchsorted(offsets[word_runs], texts.offsets),
    )


def fixed_keys(pre_tokens: pa.Array, width: int) -> np.ndarray:
    """Pack each pre-token's prefix and length into 64-bit words. Lossless below ``width`` bytes."""
    data = Ragged.from_binary(pre_tokens)
    sizes = np.minimum(data.lengths(), width)
    padded = np.pad(data.values, (0, width))
    keys = np.lib.stride_tricks.sliding_window_view(padded, width)[data.offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)
    keys[:, -1] = sizes
    return keys.view(np.uint64)


class PreTokenIndex:
    """Hash table mapping ``fixed_keys`` to insertion positions. Hits are checked for collisions."""

    def __init__(self, keys: np.ndarray, capacity: int) -> None:
        self.keys = np.zeros((capacity + 1, keys.shape[1]), np.uint64)
        self._hashes = KeyIndex(capacity)
        self.add(keys)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return reduce(lambda acc, word: mix64(acc) + word, keys.T)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be in the index."""
        self.keys[self._hashes.size :][: len(keys)] = keys
        self._hashes.add(self._hash(keys))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        positions = self._hashes.find(self._hash(keys))
        mismatches = reduce(np.bitwise_or, (self.keys.take(positions, axis=0) ^ keys).T)
        return np.where(mismatches, -1, positions)


class PreTokenCache:
    """Bounded cache of packed ``compute`` results for short pre-tokens."""

    def __init__(
        self, compute: Callable[[list[str]], Ragged], result_bytes: int = 20
    ) -> None:
        self.compute = compute
        self.capacity = CACHE_BYTES // (_ENTRY_BYTES + result_bytes)
        self.results = pa.array([], pa.large_binary())
        self._index = PreTokenIndex(
            fixed_keys(self.results, _CACHED_KEY_BYTES), self.capacity
        )

    def lookup(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's packed result, computing misses. Inputs must be distinct."""
        keys = fixed_keys(pre_tokens, _CACHED_KEY_BYTES)
        positions = self._index.find(keys)
        misses = np.flatnonzero(positions < 0)
        sizes = Ragged.from_binary(pre_tokens).lengths()
        misses = misses[np.argsort(sizes[misses], kind="stable")]
        positions[misses] = len(self.results) + np.arange(len(misses))
        words = (
            pre_tokens.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        chunks = bounded_slices(sizes[misses], _MISS_BYTES)
        computed = [self.compute(words[chunk].tolist()).to_binary() for chunk in chunks]
        results = pa.concat_arrays([self.results, *computed])

        to_cache = misses[sizes[misses] < _CACHED_KEY_BYTES][
            : self.capacity - len(self.results)
        ]
        self._index.add(keys[to_cache])
        self.results = results[: len(self.results) + len(to_cache)]
        if len(self.results) == self.capacity:
            # Evict the newest quarter, since frequent pre-tokens tend to be cached early.
            self.results = self.results[: self.capacity * 3 // 4]
            self._index = PreTokenIndex(
                self._index.keys[: len(self.results)], self.capacity
            )
        return results.take(positions)
