"""Test the parity-sketch join against brute force, and connected components on known graphs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termtide.llm import jaccard, queries
from termtide.llm.components import connected_components
from termtide.llm.jaccard_sql import NEAR_DUPLICATE_GROUPS_SQL
from termtide.llm.parity import Similarity, fold_sketch, hamming_distances, shingle_sets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, property_test_settings, prose
from tests.support import assert_matches_sql, assert_rows_equal, make_df


def shingles(text, n_words=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_clusters(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (a, set_a), (b, set_b) in combinations(doc_shingles, 2):
        if (
            None not in (a, b)
            and set_a
            and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, len(shingle_set), min(clusters[doc_id]))
        for doc_id, shingle_set in doc_shingles
    ]


def span(prefix, start, n_shingles):
    return " ".join(f"{prefix}w{n}" for n in range(start, start + n_shingles + 4))


def make_edge_case_rows():
    """Build pairs at and near the threshold, chains, borderline clusters and shared boilerplate."""
    rng = random.Random(1)
    texts = [span(n, 0, size) for n in (1, 32, 40, 64) for size in (3 * n, 4 * n)]
    texts += [span(-n, 0, size) for n in (1, 32, 40, 64) for size in (3 * n, 4 * n + 1)]
    texts += [span("chain", 14 * n, 100) for n in range(20)]
    texts += [
        f"{span('shared', 0, 80)} {prose(n, rng.randint(10, 30))}" for n in range(40)
    ]
    for _ in range(60):
        words = span("crowd", 0, 120).split()
        for position in rng.sample(range(len(words)), rng.randint(1, 4)):
            words[position] = str(rng.random())
        texts.append(" ".join(words))
    texts += [
        "A\tb",
        "a \n B",
        "É",
        "é",
        "a\xa0b",
        "x x x x x x",
        "x x x x x",
        "x x x x",
        None,
    ]
    return list(zip(rng.sample(range(10, 1000), len(texts)), texts))


def test_near_duplicate_groups_match_reference_sql(spark, supplied_dir):
    actual_df = queries.near_duplicate_groups(spark, supplied_dir)
    assert_matches_sql(actual_df, NEAR_DUPLICATE_GROUPS_SQL, supplied_dir)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + EDGE_CASE_ROWS, []], ids=["hard", "empty"]
)
def test_components_match_brute_force(spark, rows):
    assert_rows_equal(
        jaccard.jaccard_components(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_small_tiles_find_all_components_without_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_PIVOTS_PER_DOCUMENT", 0)
    actual_df = jaccard.jaccard_components(
        documents(spark, make_edge_case_rows()), tile_rows=7
    )
    assert_rows_equal(actual_df, brute_force_clusters(make_edge_case_rows()))


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    row_counts = []

    def record_row_count(func):
        return lambda df, *args: row_counts.append(df.count()) or func(df, *args)

    for name in ("_verified", "_tile_links"):
        monkeypatch.setattr(jaccard, name, record_row_count(getattr(jaccard, name)))
    rows = [(n, f"{span('hot', 0, 60)} copy{n}") for n in range(1500)]
    assert_rows_equal(
        jaccard.jaccard_components(documents(spark, rows)),
        [(n, 61, 0) for n, _ in rows],
    )
    assert sum(row_counts) <= 3 * len(rows)


@pytest.mark.parametrize(
    "threshold", [Fraction(11, 20), Fraction(3, 4), Fraction(9, 10), 1]
)
@property_test_settings
@given(st.integers(1, 600), st.floats(0, 1), st.integers())
def test_sets_at_threshold_share_enough_join_keys(
    threshold, union_size, split_ratio, prefix
):
    similarity = Similarity(5, threshold)
    max_distance = int(union_size * (1 - threshold))
    offset = round(max_distance * split_ratio)
    texts = [
        span(prefix, 0, union_size - max_distance + offset),
        span(prefix, offset, union_size - offset),
    ]
    sets = shingle_sets(pa.array(texts), 5)
    assert similarity.linked(*sets.rows())
    sketches = similarity.sketches(sets)
    entry_pairs = combinations(zip(sketches.need, sketches.keys.rows()), 2)
    assert any(len(np.intersect1d(a, b)) >= max(m, n) for (m, a), (n, b) in entry_pairs)
    first, second = (fold_sketch(row, 7) for row in sets.rows())
    assert hamming_distances(first, second[None]) <= max_distance


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (3, span(0, 0, 40)),
        (1, span(0, 1, 40)),
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (None, "b"),
    ]
    docs_df = documents(spark, [*rows, (4, None), (5, None)])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], *rows[-2:], (4, None), (5, None)],
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 999)), (400, 400)]
    actual_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges).repartition(8), 300
    )
    assert_rows_equal(
        actual_df,
        [*((n, 0) for n in range(1, 300)), *((n, 500) for n in range(501, 1000))],
    )
