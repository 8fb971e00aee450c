"""Re-Pair (Larsson and Moffat, 1999): compress token ids into rules and a shorter sequence."""

from typing import NamedTuple

import numpy as np

from termtide.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, run_offsets

# A rule takes as much storage as four symbols, so it needs at least five uses to save space.
_MIN_PAIR_COUNT = 5
_FIRST_PASS_RULES = 512
_MIN_GAIN = 0.01

_MAGIC = b"RPG1"
_UINT32 = np.dtype("<u4")


def _symbol_type(n_symbols: int) -> np.dtype:
    return np.dtype("<u2") if n_symbols <= 1 << 16 else _UINT32


class Grammar(NamedTuple):
    """A grammar-compressed sequence of token ids.

    Symbol ``s`` is either the terminal ``alphabet[s]`` or the pair ``rules[s - len(alphabet)]``.
    ``rule_lengths`` holds the number of ids that each rule expands to.
    """

    alphabet: np.ndarray
    rule_lengths: np.ndarray
    rules: np.ndarray
    symbols: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise as the magic bytes, three sizes and the four arrays, little-endian.

        Symbols use 16 bits if the grammar has at most 65,536 of them; everything else uses 32.
        """
        sizes = np.array([len(self.alphabet), len(self.rules), len(self.symbols)])
        symbol_dtype = _symbol_type(len(self.alphabet) + len(self.rules))
        parts = zip(
            (sizes, *self), (_UINT32, _UINT32, _UINT32, symbol_dtype, symbol_dtype)
        )
        return _MAGIC + b"".join(part.astype(dtype).tobytes() for part, dtype in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialise a grammar written by ``to_bytes``."""
        if data[:4] != _MAGIC:
            raise ValueError("not a grammar of token ids")
        n_ids, n_rules, n_symbols = np.frombuffer(data, _UINT32, 3, 4).tolist()
        uint32_data = np.frombuffer(data, _UINT32, n_ids + n_rules, 16)
        dtype = _symbol_type(n_ids + n_rules)
        symbol_data = np.frombuffer(
            data, dtype, 2 * n_rules + n_symbols, 16 + uint32_data.nbytes
        )
        rules, symbols = np.split(symbol_data, [2 * n_rules])
        return cls(
            uint32_data[:n_ids], uint32_data[n_ids:], rules.reshape(-1, 2), symbols
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the symbols that overlap them."""
        n_ids = len(self.alphabet)
        lengths = np.append(np.ones(n_ids, np.int64), self.rule_lengths)
        offsets = lengths_to_offsets(lengths.take(self.symbols))
        stop = int(offsets[-1]) if stop is None else min(stop, int(offsets[-1]))
        if start >= stop:
            return self.alphabet[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        expanded = np.empty(offsets[last] - offsets[first], symbols.dtype)
        while len(symbols):
            expanded[positions] = symbols
            pairs = np.flatnonzero(symbols >= n_ids)
            rules = symbols.take(pairs).astype(np.int64) - n_ids
            positions = positions.take(pairs)
            left = left_symbols.take(rules)
            symbols = np.concatenate([left, right_symbols.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.alphabet.take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )


def _frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` pairs frequent enough to justify a rule, most frequent first."""
    sorted_pairs = np.sort(pairs)
    runs = run_offsets(sorted_pairs)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    return sorted_pairs[
        runs[frequent[np.argsort(-counts[frequent], kind="stable")[:limit]]]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``candidates``, or ``len(candidates)`` if it is not found.

    The hash table does not probe: on a collision, the rarer pair is deferred to a later pass.
    """
    bits = len(candidates).bit_length() + 4

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA.astype(keys.dtype)) >> (8 * keys.itemsize - bits)

    table = np.full(1 << bits, len(candidates), np.min_scalar_type(len(candidates)))
    np.minimum.at(
        table, hash_to_slots(candidates), np.arange(len(candidates), dtype=table.dtype)
    )
    ranks = table.take(hash_to_slots(pairs))
    is_miss = np.append(candidates, pairs[0]).take(ranks) != pairs
    return np.maximum(ranks, is_miss * ranks.dtype.type(len(candidates)))


def _find_non_overlapping_pairs(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of the candidate pairs.

    Overlaps favour the more frequent pair; in a run of one symbol, every other pair is selected.
    """
    ranks = _lookup_pair_ranks(pairs, candidates)
    not_found = len(candidates)
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    runs = run_offsets(repeats - np.arange(len(repeats)))
    index_in_run = np.arange(len(repeats)) - np.repeat(runs[:-1], np.diff(runs))
    ranks[repeats[index_in_run % 2 == 0]] = not_found
    is_selected = ranks != not_found
    is_selected[1:] &= ranks[1:] < ranks[:-1]
    is_selected[:-1] &= ranks[:-1] < ranks[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions).astype(np.int64)


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols while that shortens the sequence.

    Each pass replaces a batch of the most frequent pairs, up to four times as many as the previous
    pass allowed, so replacements are vectorised rather than made one at a time. Symbols fit in 16
    bits unless the distinct ids alone nearly exhaust that range.
    """
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    dtype = _symbol_type(len(alphabet) + _FIRST_PASS_RULES)
    bits = 8 * dtype.itemsize
    symbols = (np.cumsum(is_used) - 1).astype(dtype).take(ids)
    lengths = np.ones(len(alphabet), np.int64)
    rules = np.zeros((0, 2), dtype)
    limit = _FIRST_PASS_RULES
    while (max_new_rules := min(limit, (1 << bits) - len(lengths))) and len(
        symbols
    ) > 1:
        pairs = (symbols[:-1].astype(f"u{2 * dtype.itemsize}") << bits) | symbols[1:]
        candidates = _frequent_pairs(pairs, max_new_rules)
        positions, ranks = _find_non_overlapping_pairs(pairs, candidates)
        is_frequent = np.bincount(ranks, minlength=len(candidates)) >= _MIN_PAIR_COUNT
        selected = np.flatnonzero(is_frequent.take(ranks))
        positions = positions.take(selected)
        ranks = ranks.take(selected)

        symbols[positions] = (
            (len(lengths) + np.cumsum(is_frequent) - 1).astype(dtype).take(ranks)
        )
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.take(np.flatnonzero(keep_mask))
        new_rules = np.stack(
            [candidates[is_frequent] >> bits, candidates[is_frequent]], axis=1
        ).astype(dtype)
        rules = np.vstack([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
        if len(positions) <= _MIN_GAIN * len(symbols) and len(candidates) < limit:
            break
        limit *= 4
    return Grammar(alphabet.astype(_UINT32), lengths[len(alphabet) :], rules, symbols)
