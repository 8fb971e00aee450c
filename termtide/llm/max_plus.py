"""SentencePiece segmentation as a maximum-weight path in the (max, +) semiring.

The state of a path is its last piece. In a unigram model, an edge's weight is the log probability
of its piece. A BPE model has no such weights, but a piece sequence is a valid BPE encoding if and
only if every adjacent pair encodes to itself (Berglund and van der Merwe, 2023). BPE edges thus
have weight 0 for a valid transition and minus infinity otherwise, leaving exactly one valid path.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termtide.llm.arrays import Ragged, bounded_slices, lengths_to_offsets
from termtide.llm.pieces import Lattice, PieceVocabulary
from termtide.llm.pretokens import PreTokenCache

_CACHE_SLOTS = 2_097_143
_WALK_CELLS = 1 << 17
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Subtracted from a unigram model's lowest score to score an unknown character.
_UNKNOWN_PENALTY = 10.0


class BoundaryStates(NamedTuple):
    """The ids and spans of pieces that can cover the last character before a chunk boundary."""

    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Lane(NamedTuple):
    """A text to score after the piece ``before``, up to its end or each (start, piece) exit."""

    text: str
    before: int
    exits: tuple[tuple[int, int], ...] = ()


class Chunk:
    """The span ``begin`` to ``end`` of a window with one piece length of context on each side.

    There is one lane per entry state. All paths converge at a barrier, so if the chunk has any,
    these ``heads`` stop at the first barrier and a single ``tail`` starts at the last. The text in
    between adds the same weight to every path.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, window: str, begin: int, end: int
    ) -> None:
        entries = self._states(vocabulary, window, begin)
        self.end, self.exits = end, self._states(vocabulary, window, end)
        entry_states = zip(entries.ends, entries.pieces)
        positions = range(max(begin, 1), end)

        def build_exit_lane(start: int, prev_piece: int) -> Lane:
            exits = zip(
                (self.exits.starts - start).tolist(), self.exits.pieces.tolist()
            )
            return Lane(window[start:end], prev_piece, tuple(exits))

        first = next(
            (pos for pos in positions if vocabulary.is_barrier(window, pos)), None
        )
        if first is None:
            self.heads = [build_exit_lane(*state) for state in entry_states]
            self.tail = []
        else:
            last = next(
                pos for pos in reversed(positions) if vocabulary.is_barrier(window, pos)
            )
            self.heads = [
                Lane(window[start:first], piece) for start, piece in entry_states
            ]
            self.tail = [build_exit_lane(last, vocabulary.unknown)]

    @staticmethod
    def _states(
        vocabulary: PieceVocabulary, window: str, boundary: int
    ) -> BoundaryStates:
        ids = vocabulary.ids
        max_piece_len = vocabulary.longest
        states = [
            (ids[window[start:end]], start, end)
            for start in range(max(boundary - max_piece_len, 0), boundary)
            for end in range(boundary, min(start + max_piece_len, len(window)) + 1)
            if window[start:end] in ids
        ]
        if boundary == 0 or window[boundary - 1] not in ids:
            states.append((vocabulary.unknown, boundary - 1, boundary))
        return BoundaryStates(*np.array(states).T)


class PieceEncoder:
    """Computes best paths and transfer matrices for a BPE or unigram model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = vocabulary = PieceVocabulary(model)
        processor = vocabulary.library
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if vocabulary.unknown in self.byte_ids:
            raise ValueError(
                "the model needs byte fallback, or its ids could not be decoded"
            )
        self.merges = not self._is_unigram()
        known_ids = list(vocabulary.ids.values())
        self.weights = np.zeros(vocabulary.size)
        if self.merges:
            encodings = vocabulary.library_ids(list(vocabulary.ids))
            self.weights[[n for n, ids in zip(known_ids, encodings) if ids != [n]]] = (
                -np.inf
            )
        else:
            self.weights[known_ids] = processor.get_score(known_ids)
            self.weights[vocabulary.unknown] = (
                self.weights[known_ids].min() - _UNKNOWN_PENALTY
            )
        self._memo_pairs = np.full(_CACHE_SLOTS, -1, np.int64)
        self._memo_answers = np.zeros(_CACHE_SLOTS, bool)
        self.cache = PreTokenCache(self._backtrace)

    def _is_unigram(self) -> bool:
        """Detect a unigram model by trying n-best encoding, which only unigram models support."""
        try:
            return bool(self.vocabulary.library.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False

    def _may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        vocabulary = self.vocabulary
        pair_keys = prev_pieces * vocabulary.size + pieces
        slots = pair_keys % _CACHE_SLOTS
        allowed = self._memo_answers[slots]
        cache_misses = self._memo_pairs[slots] != pair_keys
        if cache_misses.any():
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            id_pairs = np.stack(
                np.divmod(unique_keys, vocabulary.size), axis=1
            ).tolist()
            pair_texts = [
                vocabulary.pieces[a] + vocabulary.pieces[b] for a, b in id_pairs
            ]
            encoded = zip(id_pairs, vocabulary.library_ids(pair_texts))
            valid = np.array(
                [ids == pair or vocabulary.unknown in pair for pair, ids in encoded]
            )
            allowed[cache_misses] = valid[inverse]
            self._memo_pairs[unique_keys % _CACHE_SLOTS] = unique_keys
            self._memo_answers[unique_keys % _CACHE_SLOTS] = valid
        return allowed

    def _edge_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self.merges:
            return self.weights[pieces]
        return np.where(
            self._may_follow(prev_pieces, pieces), self.weights[pieces], -np.inf
        )

    def _walk(
        self, lattice: Lattice, prev_pieces: Sequence[int] | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning each cell's best path weight and last piece.

        One path per cell is enough: BPE has only one valid path, and unigram weights do not depend
        on earlier pieces.
        """
        weight = np.full(len(lattice.codes), -np.inf)
        last_piece = np.full(len(lattice.codes), self.vocabulary.unknown)
        weight[lattice.first], last_piece[lattice.first] = 0.0, prev_pieces
        for starts, ends, pieces in lattice.steps:
            candidates = weight[starts] + self._edge_weights(last_piece[starts], pieces)
            improved = np.flatnonzero(candidates > weight[ends])
            targets = ends[improved]
            weight[targets], last_piece[targets] = (
                candidates[improved],
                pieces[improved],
            )
        return weight, last_piece

    def _backtrace(self, texts: list[str]) -> Ragged:
        lattice = Lattice(self.vocabulary, texts)
        unk_id = self.vocabulary.unknown
        _, last_piece = self._walk(lattice, unk_id)
        on_path = np.zeros(len(last_piece), bool)
        cells = lattice.final
        first = lattice.first
        while (active := cells > first).any():
            cells, first = cells[active], first[active]
            on_path[cells] = True
            cells = cells - self.vocabulary.lengths[last_piece[cells]]
        cells = np.flatnonzero(on_path)
        ids = last_piece[cells]
        widths = np.ones(len(cells), np.int64)
        oov_codes = lattice.codes[cells[ids == unk_id] - 1]
        widths[ids == unk_id] += np.searchsorted(
            _UTF8_WIDTH_THRESHOLDS, oov_codes, "right"
        )
        ids = np.repeat(ids, widths).astype(np.int32)
        fallback_bytes = oov_codes.tobytes().decode("utf-32-le").encode()
        ids[ids == unk_id] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return Ragged(
            ids, lengths_to_offsets(widths)[np.searchsorted(cells, lattice.offsets)]
        )

    def encode(self, normalized: pa.Array) -> Ragged:
        """Encode each text along its best path, computed once per distinct pre-token."""
        pre_tokens = self.vocabulary.pre_tokens(normalized)
        return pre_tokens.joined(self.cache.lookup(pre_tokens.distinct), np.int32)

    def _lane_weights(self, lanes: list[Lane]) -> Iterator[np.ndarray]:
        for batch in bounded_slices(
            np.array([len(lane.text) + 1 for lane in lanes]), _WALK_CELLS
        ):
            texts, prev_pieces, all_exits = zip(*lanes[batch])
            lattice = Lattice(self.vocabulary, texts)
            weight, last = self._walk(lattice, prev_pieces)
            for first, final, exits in zip(lattice.first, lattice.final, all_exits):
                if exits:
                    starts, pieces = np.array(exits).T
                    yield weight[first + starts] + self._edge_weights(
                        last[first + starts], pieces
                    )
                else:
                    yield weight[[final]]

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> Iterator[np.ndarray]:
        """Yield each chunk's matrix of best entry-to-exit weights, up to an additive constant."""
        lanes = list(
            dict.fromkeys(lane for chunk in chunks for lane in chunk.heads + chunk.tail)
        )
        get_weights = dict(zip(lanes, self._lane_weights(lanes))).get
        for chunk in chunks:
            yield np.stack(list(map(get_weights, chunk.heads))) + sum(
                map(get_weights, chunk.tail)
            )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the (max, +) semiring. The operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path.

    The up-sweep multiplies the matrices pairwise in a tree. The down-sweep uses each product's
    known entry and exit states to select the state between its two factors.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[n : n + 2]) for n in range(0, len(level), 2)]
        )
    exits = [int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        spans, exits = pairwise([0, *exits]), []
        for n, (source, target) in enumerate(spans):
            if 2 * n + 1 < len(level):
                exits.append(
                    int((level[2 * n][source] + level[2 * n + 1][:, target]).argmax())
                )
            exits.append(target)
    return exits
