"""Round-trip tests for Re-Pair grammars and token files."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termtide.llm.grammar import Grammar, compress
from termtide.llm.pretokens import tokenizer_file
from termtide.llm.queries import BYTE_TOKENIZER
from termtide.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import documents, property_test_settings
from tests.support import collect_rows

repeated_phrases = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40))
)


@property_test_settings
@given(repeated_phrases, st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trips_any_range(repeats, start, stop):
    ids = [token_id for phrase, n_repeats in repeats for token_id in phrase * n_repeats]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("phrase", [[7], [5, 9, 5, 1, 8]])
def test_nested_rules_compress_repeated_phrases(phrase):
    grammar = compress(np.array(phrase * 20_000, np.uint32))
    assert len(grammar.to_bytes()) < 400
    assert grammar.rule_lengths.max() > 1_000


def test_compresses_ids_beyond_16_bit_range():
    ids = np.tile(np.random.default_rng(1).permutation(70_000), 5).astype(np.uint32)
    compressed = compress(ids).to_bytes()
    assert len(compressed) < ids.nbytes
    assert np.array_equal(Grammar.from_bytes(compressed).expand(), ids)


def test_files_store_all_documents_in_id_order_and_support_range_reads(
    spark, corpus, tmp_path
):
    (rows, docs), path = corpus, tokenizer_file(BYTE_TOKENIZER)
    write_token_files(docs, str(tmp_path), path, end_id=2, shard_tokens=1)
    encoded = Tokenizer.from_file(path).encode_batch([text or "" for _, text in rows])
    expected = [
        (row[0], np.array([*e.ids, 2], "<u4").tobytes())
        for row, e in zip(rows, encoded)
    ]
    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert Counter((row[0], row[3]) for row in stored_rows) == Counter(expected)
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id, *_ in stored_rows]
    assert sort_keys == sorted(sort_keys)
    stream = bytearray()
    for _, start, n_tokens, ids in stored_rows:
        assert (4 * start, 4 * n_tokens) == (len(stream), len(ids))
        stream += ids
    for start, stop in [(3, 10), (len(stream) // 16, len(stream))]:
        chunks = sorted(
            collect_rows(read_token_range(spark, str(tmp_path), start, stop))
        )
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, [(1, "kept")]),
        str(tmp_path),
        tokenizer_file(BYTE_TOKENIZER),
        2,
    )
    write_token_files(*args)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*args)
