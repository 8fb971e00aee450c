"""Tests for corpus search: shuffle volume and edge-case inputs."""

import math
from itertools import combinations

import pytest

from termtide.operators.search import search_corpus
from termtide.scaling.joins import BROADCAST_ROWS_SETTING
from tests.support import (
    assert_rows_equal,
    configured,
    make_corpus_df,
    make_df,
    metered,
)


def make_lookups_df(spark, lookups):
    rows = [(n, account_id, None, term) for n, (account_id, term) in enumerate(lookups)]
    return make_df(spark, "term_lookups", rows)


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id bigint, account_id bigint, text string", rows)


def test_phrase_candidates_are_not_shuffled(spark):
    words = [f"word{n}" for n in range(10)]
    n_docs = 200
    phrases = [" ".join(triple) for triple in combinations(words, 3)]
    documents_df = make_corpus_df(spark, [" ".join(words)] * n_docs)
    with metered(spark) as row_counts:
        result_df = search_corpus(
            documents_df, make_lookups_df(spark, [(1, term) for term in phrases]), k=1
        )
        assert_rows_equal(result_df, [(1, term, 1, 0, 0.0) for term in phrases])
    assert row_counts["shuffled"] < len(phrases) * n_docs / 4


@pytest.mark.parametrize("settings", [{}, {BROADCAST_ROWS_SETTING: "0"}])
def test_search_handles_nulls_empty_values_and_equivalent_queries(spark, settings):
    documents = [(1, 1, "aaa aaa bbb"), (2, 1, "bbb ccc"), (3, 1, None), (4, 1, "")]
    documents += [(None, 1, "aaa bbb"), (5, None, "aaa bbb"), (6, 2, "aaa")]
    query_variants = ["aaa bbb", "BBB  aaa", "aaa is bbb aaa"]
    lookups = [
        (1, term)
        for term in [*query_variants, "aaa", "aaa", "aaa ccc", "aaa zzz", "", "a", None]
    ]
    lookups += [(None, "aaa"), (2, "aaa bbb"), (3, "aaa")]
    idf_aaa = math.log(6 / 3)
    idf_bbb = math.log(6 / 4)
    expected = [(1, term, 1, 1, 2 * idf_aaa + idf_bbb) for term in query_variants]
    with configured(spark, settings):
        result_df = search_corpus(
            make_documents_df(spark, documents), make_lookups_df(spark, lookups), k=10
        )
        assert_rows_equal(
            result_df,
            [*expected, (1, "aaa", 1, 1, 2 * idf_aaa), (1, "aaa", 2, None, idf_aaa)],
        )


def test_rows_sharing_doc_id_match_phrase_when_each_word_occurs_in_exactly_one_row(
    spark,
):
    duplicate_rows = [(1, 1, "aaa bbb")] * 2
    split_rows = [(2, 1, "aaa"), (2, 1, "bbb")]
    cross_account_rows = [(3, 1, "aaa"), (3, 2, "bbb")]
    other_rows = [(n, 1, "bbb") for n in (4, 5)]
    documents_df = make_documents_df(
        spark, duplicate_rows + split_rows + cross_account_rows + other_rows
    )
    result_df = search_corpus(
        documents_df,
        make_lookups_df(spark, [(1, "aaa bbb"), (1, "aaa"), (2, "bbb")]),
        2,
    )
    idf_aaa = math.log(8 / 5)
    idf_bbb = math.log(8 / 6)
    word_hits = [
        (1, "aaa", 1, 1, idf_aaa),
        (1, "aaa", 2, 1, idf_aaa),
        (2, "bbb", 1, 3, 0.0),
    ]
    assert_rows_equal(
        result_df,
        [
            *word_hits,
            (1, "aaa bbb", 1, 2, idf_aaa + idf_bbb),
            (1, "aaa bbb", 2, 3, idf_aaa + idf_bbb),
        ],
    )
