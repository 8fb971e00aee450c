"""Test word-cached BPE against ``tokenizers``, and sum-of-squares packing against brute force."""

import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from tokenizers import Tokenizer, pre_tokenizers

from termtide.llm import packing, queries
from termtide.llm.bpe import WordEncoder
from termtide.llm.pretokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    crc32,
    documents,
    property_test_settings,
    prose,
)
from tests.support import assert_rows_equal, collect_rows


@cache
def encoders(name):
    path = tokenizer_file(name)
    return WordEncoder(Path(path).read_text()), Tokenizer.from_file(path)


def encode_with_eos(text):
    _, tokenizer = encoders(queries.WORD_TOKENIZER)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
@property_test_settings
@given(edge_case_texts)
def test_word_encoder_matches_reference_tokenizer(name, text):
    word_encoder, tokenizer = encoders(name)
    texts = ["ends in é", text, f"And {text} so"]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in word_encoder.encode(pa.array(texts)).rows()
    ] == expected


def test_falls_back_to_full_text_encoding_when_word_boundaries_differ():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    for text in ("word, word.\nword", "word"):
        actual = WordEncoder(tokenizer.to_str()).encode(pa.array([text]))
        assert actual.values.tolist() == tokenizer.encode(text).ids


def test_pieces_are_packed_intact_and_contiguously_into_few_sequences(corpus):
    rows, docs_df = corpus
    packed = collect_rows(queries.pack_with_defaults(docs_df))
    expected = [
        (doc_id, start // 2048, start, len(piece), crc32(piece))
        for doc_id, text in rows
        for token_ids in [encode_with_eos(text)]
        for start in range(0, len(token_ids), 2048)
        for piece in [token_ids[start : start + 2048]]
    ]
    assert Counter(row[:5] for row in packed) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(packed, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 2


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = random.Random(1).choices(range(1, 21), k=150), []
    for length, bin_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(np.array(lengths), 20)
    ):
        gaps += [20] * (20 not in gaps)
        feasible_bins = [n for n, gap in enumerate(gaps) if gap >= length]
        candidate_gaps = [
            [*gaps[:n], gaps[n] - length, *gaps[n + 1 :]] for n in feasible_bins
        ]
        assert offset == 20 - gaps[bin_id]
        gaps[bin_id] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidate_gaps))


def test_duplicates_are_spread_across_pools_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(1, "same")] * 200 + [(n, prose(n, n % 9)) for n in range(2, 100)]
    )
    path = tokenizer_file(queries.WORD_TOKENIZER)
    packed = collect_rows(packing.pack_documents(docs_df, path, 0, 32, 60))
    assert_rows_equal(
        packing.pack_documents(docs_df.coalesce(1), path, 0, 32, 60), packed
    )
    assert max(Counter(row[5] % 5 for row in packed).values()) < 100


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    path = tokenizer_file(queries.WORD_TOKENIZER)
    placements_df = packing.pack_documents(docs_df, path, 0)
    sequences = dict(
        collect_rows(
            packing.assemble_sequences(
                packing.tokenize_into_pieces(docs_df, path, 0), placements_df
            )
        )
    )
    for *_, length, checksum, sequence_id, offset in collect_rows(placements_df):
        assert (
            crc32(np.frombuffer(sequences[sequence_id], "<u4", length, 4 * offset))
            == checksum
        )
