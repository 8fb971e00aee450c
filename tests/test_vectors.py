"""Tests for sparse vector addition, validation and packing."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from termtide.jobs import quarantine
from termtide.operators import vectors
from tests.samples import INVALID_VECTORS, VALID_VECTORS
from tests.support import assert_rows_equal, make_df


def added(spark, a, b, strict=False):
    pairs_df = make_df(spark, "vector_pairs", [(0, a, b), (1, b, a)])
    a_plus_b, b_plus_a = (
        vectors.add_pairs(pairs_df, strict).select("status", "vec").collect()
    )
    assert a_plus_b == b_plus_a
    return a_plus_b


def make_vectors_df(spark, sparse_vectors):
    return make_df(
        spark,
        "term_vectors",
        [(n, 1, vector) for n, vector in enumerate(sparse_vectors)],
    )


@pytest.mark.parametrize(
    ("a", "b", "total"),
    [
        ((2, [0], [0.1]), (2, [1], [0.1]), (2, [0, 1], [0.1, 0.1])),
        ((2, [1], [0.1]), (2, [1], [0.1]), (2, [1], [0.2])),
        ((8, [5], [1.0]), (8, [1], [2.0]), (8, [1, 5], [2.0, 1.0])),
        ((2, [0], [1.0]), (2, [0], [-1.0]), (2, [0], [0.0])),
        ((2, [], []), (2, [], []), (2, [], [])),
    ],
    ids=["disjoint", "shared index", "indices get sorted", "zero stays", "empty"],
)
def test_adds_vector_pairs(spark, a, b, total):
    assert added(spark, a, b, strict=True) == ("ok", total)


def test_size_mismatch_is_flagged_or_raises_in_strict_mode(spark):
    a, b = (2, [0], [0.1]), (3, [0], [0.1])
    assert added(spark, a, b) == ("size_mismatch", None)
    with pytest.raises(SparkRuntimeException, match="cannot add vectors of sizes"):
        added(spark, a, b, strict=True)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.tuples(*[st.dictionaries(st.integers(0, 7), st.floats(-9, 9), min_size=2)] * 3)
)
def test_pairwise_addition_matches_aggregate_sum(spark, weight_maps):
    sparse_vectors = [
        (8, sorted(weights), [weights[index] for index in sorted(weights)])
        for weights in weight_maps
    ]
    total = reduce(
        lambda acc, vector: tuple(added(spark, acc, vector).vec), sparse_vectors
    )
    summed_df = vectors.sum_vectors(
        make_vectors_df(spark, sparse_vectors), ["account_id"]
    )
    assert_rows_equal(summed_df.select("idx", "total"), zip(*total[1:]))


def test_unpack_and_pack_round_trip(spark):
    non_empty_vectors = [vector for vector in VALID_VECTORS if vector[1]]
    entries_df = vectors.unpack_vectors(
        make_vectors_df(spark, non_empty_vectors)
    ).repartition(5)
    packed_df = vectors.pack_vectors(entries_df, ["vector_id"]).orderBy("vector_id")
    assert [row.vec for row in packed_df.collect()] == non_empty_vectors


def test_invalid_vectors_are_quarantined_with_reason(spark, tmp_path):
    invalid_vectors, reasons = zip(*INVALID_VECTORS)
    assert quarantine.unpack_vectors(
        make_vectors_df(spark, invalid_vectors), str(tmp_path)
    ).isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(quarantined_df.select("vector_id", "reason"), enumerate(reasons))
