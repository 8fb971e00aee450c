"""Tests for two-tier token counting, using the SentencePiece library as the reference."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from termtide.llm import queries
from termtide.llm.arrays import KeyIndex, Ragged
from termtide.llm.pretokens import PreTokenCache
from termtide.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_token_count_table,
)
from tests.llm.corpora import documents, prose
from tests.support import assert_rows_equal, configured, get_physical_plan


def test_token_counts_match_sentencepiece(corpus, model_path, library):
    rows, docs = corpus
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(count_tokens(docs, model_path), expected)


@pytest.mark.parametrize("tasks", ["8", "40"])
def test_frequent_pre_tokens_bypass_second_tier_cache(
    spark, model_path, library, tasks
):
    docs = documents(spark, [(n, "alpha beta " * 50 + prose(n, 20)) for n in range(20)])
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        count_table = build_token_count_table(docs, model_path, size=2)
    counter = TokenCounter(Path(model_path).read_bytes(), *count_table)
    text = "beta alpha alphas"
    counter.cache.compute = Mock(wraps=counter.cache.compute)
    for _ in range(2):
        assert counter.count(pa.array([text])).tolist() == [len(library.encode(text))]
    counter.cache.compute.assert_called_once_with(["▁alphas"])


def test_count_tokens_does_not_shuffle(spark, model_path):
    count_table = build_token_count_table(documents(spark, [(1, "word")]), model_path)
    large_df = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in get_physical_plan(
        count_tokens(large_df, model_path, count_table)
    )


def test_flags_documents_over_4096_tokens(spark, tmp_path):
    rows = [(n, " ".join(["a"] * n)) for n in (4096, 4097)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    counts_df = queries.document_token_counts(spark, str(tmp_path))
    assert_rows_equal(counts_df, [(4096, 8191, 4096, False), (4097, 8193, 4097, True)])


def test_full_cache_respects_capacity_and_returns_correct_results():
    cache = PreTokenCache(
        lambda words: Ragged.from_binary(pa.array([w[::-1] for w in words]))
    )
    cache.capacity = 40
    for seed in range(20):
        words = sorted(set(prose(seed, 30).encode().split()))
        assert cache.lookup(pa.array(words)).to_pylist() == [
            word[::-1] for word in words
        ]
        assert 0 < len(cache.results) <= 40


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_key_index_finds_only_inserted_keys(size):
    keys = np.random.default_rng(1).permutation(10_000).astype(np.uint64) ** np.uint64(
        3
    )
    indices = KeyIndex(size).add(keys[:size]).find(keys)
    assert indices.tolist() == [*range(size), *[-1] * (10_000 - size)]
