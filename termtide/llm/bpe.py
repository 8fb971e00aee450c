"""Encode text with a ``tokenizers`` vocabulary, calling the library once per distinct word."""

import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termtide.llm.arrays import Ragged, lengths_to_offsets
from termtide.llm.pretokens import PreTokenCache, PreTokens, byte_class
from termtide.llm.tasks import broadcast_worker_state

TOKEN_ID = "<u4"

_WHITESPACE = byte_class(b" \n")
_LETTER = byte_class(string.ascii_letters.encode())
_VISIBLE = byte_class(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of the two-byte and three-byte ranges that contain no whitespace.
_VISIBLE_TWO_BYTE_LEAD = byte_class(bytes(range(0xC3, 0xE0)))
_VISIBLE_THREE_BYTE_LEAD = byte_class(bytes([0xE0, *range(0xE4, 0xF0)]))

# The Latin, Greek and Cyrillic letters.
_ALPHABETS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = (
    "It's a test, of  the e.g. cuts.\n\n  So: x=f(y);\nwe'll été 中文 12 345!? a_b \n"
)


class WordEncoder:
    """Encodes texts exactly as the library does, without special tokens, padding or truncation.

    Texts are split only at boundaries shared by the usual BPE split patterns: before whitespace
    that follows a visible character, between such a newline and a letter, and before punctuation
    that follows a letter. If splitting changes the ids of a probe text, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cache = PreTokenCache(self._encode_each)
        added_chars = "".join(
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.marks = byte_class(
            "".join(set(string.punctuation) - set(added_chars)).encode()
        )
        self.cuts_words = not set(added_chars) & set(" \n")
        self.spelling = self._letter_spelling()
        letters = "".join(map(chr, self.spelling)).strip()
        self.is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self.cuts_words &= self.encode(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._whole(_PROBE_TEXT)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, text: str) -> list[str]:
        """Normalise the text and split it into the pre-tokens that the BPE model receives."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from letters and a leading space to their preprocessed forms.

        The table is empty if plain words cannot safely be translated character by character.
        """
        char_map = {
            ord(word[0]): parts[0][:-1]
            for word in (f"{character}a" for character in f" {_ALPHABETS}")
            if len(parts := self._prepared(word)) == 1
        }
        word = "".join(map(chr, char_map))
        is_valid = all(
            self._prepared(w) == [w.translate(char_map)] for w in (word, word[:0:-1])
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        has_token_conflict = any(
            set(token.content) <= set(word) for token in added_tokens
        )
        return (
            char_map
            if is_valid and word.startswith(" ") and not has_token_conflict
            else {}
        )

    def _encode_each(self, words: list[str]) -> Ragged:
        """Encode each word. Plain words go directly to the BPE model, which is 3x as fast."""
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        rows = [
            (
                [t.id for t in tokenize(word.translate(char_map))]
                if is_plain
                else self._whole(word)
            )
            for word, is_plain in zip(words, map(self.is_plain, words))
        ]
        ids = np.fromiter(chain.from_iterable(rows), TOKEN_ID)
        return Ragged(ids, lengths_to_offsets(list(map(len, rows))))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        if self.cuts_words:
            pos = np.flatnonzero((_WHITESPACE | self.marks).take(data[3:])) + 3
            prev = data[pos - 1]
            visible = (
                _VISIBLE[prev]
                | _VISIBLE_TWO_BYTE_LEAD[data[pos - 2]]
                | _VISIBLE_THREE_BYTE_LEAD[data[pos - 3]]
            )
            is_boundary[pos] = np.where(_WHITESPACE[data[pos]], visible, _LETTER[prev])
            newlines = np.flatnonzero(is_boundary[:-1] & (data[:-1] == ord("\n")))
            is_boundary[newlines + 1] = _LETTER[data[newlines + 1]]
        return is_boundary

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> Ragged:
        """Return the token ids of each text, followed by ``eos_id`` if one is given."""
        data = Ragged.from_binary(texts)
        words = PreTokens.cut(data, self._cuts(data.values))
        ids = words.joined(self.cache.lookup(words.distinct), TOKEN_ID)
        if eos_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            lengths_to_offsets(ids.lengths() + 1),
        )


def shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], WordEncoder]:
    """Return a getter for the worker's encoder, built from a ``.json`` tokenizer file.

    The contents are broadcast, so executors do not need the file on disk.
    """
    return broadcast_worker_state(
        spark, WordEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
