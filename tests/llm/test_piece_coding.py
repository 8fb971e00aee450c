"""Tests for the max-plus scan encoder, using the SentencePiece library as the reference."""

import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from sentencepiece import SentencePieceProcessor

from termtide.llm.max_plus import PieceEncoder, best_exit_states, max_plus
from termtide.llm.piece_coding import decode_pieces, encode_pieces
from tests.llm.corpora import edge_case_texts, documents, property_test_settings, prose
from tests.support import assert_rows_equal, make_df


@cache
def encoder_of(path):
    return PieceEncoder(Path(path).read_bytes())


def test_encoding_matches_sentencepiece_and_round_trips(corpus, model_path, library):
    rows, docs = corpus
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        decode_pieces(encode_pieces(docs, model_path), model_path), expected
    )


@property_test_settings
@given(edge_case_texts)
def test_best_path_matches_bpe_encoding(model_path, library, text):
    encoder = encoder_of(model_path)
    ids = encoder.encode(encoder.vocabulary.normalize(pa.array([text])))
    assert ids.values.tolist() == library.encode(text)


@pytest.mark.parametrize("chunk_chars", [1, 37])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, model_path, library, chunk_chars
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "eint", "-= ", "中😀\n")
    ]
    texts = [
        *random_texts,
        "a" * 1001,
        " " * 333,
        "=" * 200 + "x",
        prose(1, 300),
        "short",
    ]
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts))), model_path, 0, chunk_chars
    )
    assert_rows_equal(encoded_df, enumerate(library.encode(texts)))


def test_unigram_model_selects_most_probable_path(spark, tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Build the model protobuf by hand: <unk>, the byte pieces, and all a/b strings of length 1-4.
    rng = random.Random(2)
    words = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("ab", repeat=n)
    ]
    model = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(f"<0x{n:02X}>", 0, 6) for n in range(256)
    )
    model += b"".join(
        serialize_piece(word, -rng.randrange(64, 512) / 64, 1) for word in ["▁", *words]
    )
    (tmp_path / "unigram.model").write_bytes(
        model + encode_field(2, b"\x18\x01\x98\x02\x01")
    )
    path = str(tmp_path / "unigram.model")
    processor = SentencePieceProcessor(path)
    text = "".join(rng.choices("ab", k=900)) + " é ab"
    ids = encode_pieces(documents(spark, [(1, text)]), path, 0, 20).first().ids
    assert processor.decode(ids) == text
    assert sum(processor.get_score(ids)) == sum(
        processor.get_score(processor.encode(text))
    )


def test_max_plus_scan_finds_optimal_state_sequence():
    rng = np.random.default_rng(3)
    sizes = [1, 3, 2, 4, 3, 2]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, [0, *states], states))

    assert best_exit_states(matrices) == list(
        max(product(*map(range, sizes[1:])), key=score_path)
    )
    a, b, c = matrices[1:4]
    assert max_plus(max_plus(a, b), c) == pytest.approx(max_plus(a, max_plus(b, c)))


def test_decoding_handles_null_control_and_invalid_ids(spark, model_path, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(1, None), (2, [1, *hello_ids, None, 2, -1, 32_000]), (3, [lead_byte_id])]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id bigint, ids array<int>", rows), model_path
    )
    assert_rows_equal(decoded_df.drop("ids"), [(1, ""), (2, "hello"), (3, "�")])
