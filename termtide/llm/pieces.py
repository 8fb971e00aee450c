"""A SentencePiece vocabulary and the lattice of all possible segmentations of a text."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from termtide.llm.arrays import KeyIndex, Ragged, lengths_to_offsets
from termtide.llm.pretokens import PreTokens

# A serialised normalizer_spec with no character map, no dummy prefix and no whitespace trimming.
# Appending it to a model overrides those three fields.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_CODE_BITS = 21
_NO_CHARACTER = (1 << _CODE_BITS) - 1


class PieceVocabulary:
    """The regular (non-special) pieces of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        self.size = sp.get_piece_size()
        self.unknown = sp.unk_id()
        self.pieces = sp.id_to_piece(list(range(self.size)))
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self.ids = {
            piece: n
            for n, piece in enumerate(self.pieces)
            if not any(f(n) for f in special_checks)
        }
        self.longest = max(map(len, self.ids))
        self.lengths = np.ones(self.size, np.int64)
        self.lengths[list(self.ids.values())] = list(map(len, self.ids))

        # A character boundary is a barrier if the byte pair across it does not occur in any piece.
        self._separate = np.ones((256, 256), bool)
        self._separate[:, 0x80:0xC0] = False
        for pair in set(
            chain.from_iterable(pairwise(piece.encode()) for piece in self.ids)
        ):
            self._separate[pair] = False

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation, including its whitespace marker and dummy prefix."""
        raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [self.library.normalize(text) for text in raw], pa.large_binary()
        )

    def barriers(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the normalised bytes that start a piece in every segmentation."""
        mask = np.ones(len(data), bool)
        mask[1:] = self._separate.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        return mask

    def is_barrier(self, text: str, position: int) -> bool:
        """Return whether every segmentation of a normalised text splits before ``position``."""
        return self._separate[
            text[position - 1].encode()[-1], text[position].encode()[0]
        ]

    def pre_tokens(self, normalized: pa.Array) -> PreTokens:
        """Split normalised texts at barriers into pre-tokens that can be encoded independently."""
        data = Ragged.from_binary(normalized)
        return PreTokens.cut(data, self.barriers(data.values))

    def library_ids(self, normalized: list[str]) -> list[list[int]]:
        """Encode already normalised texts with the SentencePiece library."""
        return self._verbatim.encode(normalized, num_threads=1)

    @cached_property
    def trie(self) -> tuple[KeyIndex, np.ndarray]:
        """An index from (node, character) to the child node id minus 1, and each node's piece id."""
        nodes, keys = {"": 0}, []
        for piece in self.ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    keys.append(
                        nodes[piece[: end - 1]] << _CODE_BITS | ord(piece[end - 1])
                    )
                    nodes[piece[:end]] = len(keys)
        children = KeyIndex(len(keys)).add(np.array(keys, np.uint64))
        return children, np.array([self.ids.get(prefix, -1) for prefix in nodes])


class Lattice:
    """All piece occurrences in a batch of normalised texts, arranged for vectorised traversal.

    A text of n characters has n + 1 cells, from ``first`` to ``final``. An edge connects the cell
    before a piece to the cell after it; an out-of-vocabulary character gets an edge with the
    unknown piece. ``steps[j]`` holds (from, to, piece) for the edges that start at character j.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: Sequence[str]) -> None:
        n_cells = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.offsets = lengths_to_offsets(n_cells)
        self.first, self.final = self.offsets[:-1], self.offsets[1:] - 1
        self.codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).copy()
        self.codes[self.final] = _NO_CHARACTER

        starts, pieces = self._edges(vocabulary)
        positions = (np.arange(len(self.codes)) - np.repeat(self.first, n_cells))[
            starts
        ]
        order = np.argsort(
            positions.astype(np.min_scalar_type(n_cells.max())), kind="stable"
        )
        starts, pieces = starts[order], pieces[order]
        ends = starts + vocabulary.lengths[pieces]
        self.steps = [
            (starts[a:b], ends[a:b], pieces[a:b])
            for a, b in pairwise(lengths_to_offsets(np.bincount(positions)).tolist())
        ]

    def _edges(self, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
        children, piece_by_node = vocabulary.trie
        cells = np.flatnonzero(self.codes != _NO_CHARACTER)
        nodes = np.zeros(len(cells), np.uint64)
        starts = []
        pieces = []
        for depth in range(vocabulary.longest):
            nodes = (
                children.find(
                    nodes << np.uint64(_CODE_BITS) | self.codes[cells + depth]
                )
                + 1
            )
            piece_ids = piece_by_node.take(nodes)
            if depth == 0:
                piece_ids[piece_ids < 0] = vocabulary.unknown
            matched = np.flatnonzero(piece_ids >= 0)
            active = np.flatnonzero(nodes)
            starts.append(cells[matched])
            pieces.append(piece_ids[matched])
            cells = cells[active]
            nodes = nodes[active].astype(np.uint64)
        return np.concatenate(starts), np.concatenate(pieces)
