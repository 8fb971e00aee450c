"""Tests for importance resampling, using held-out labels and synthetic low-quality documents."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from termtide.llm import quality, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, make_df


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_resampling_agrees_with_held_out_labels(spark, supplied_dir):
    docs, labels = (
        queries.read(spark, supplied_dir, name) for name in ("documents", "labels")
    )
    resampled_df = quality.resample_documents(docs, labels.filter("doc_id % 3 > 0"))
    holdout_df = resampled_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.15


def test_filter_detects_noise_at_any_offset_and_preserves_columns(spark):
    clean_rows = [(n, prose(n, 200)) for n in range(60)]
    noisy_rows = [(n, prose(n, 200).replace(" ", " ### ")) for n in range(60, 70)]
    noisy_rows += [(n, f"{prose(n, 200)} {f'w{n} ' * 2000}") for n in range(70, 80)]
    labels = make_labels_df(
        spark, [(n, int(n < 60)) for n in range(0, 80, 2)] + [(None, 1), (1, None)]
    )
    docs = documents(
        spark,
        [
            *clean_rows,
            *noisy_rows,
            (None, prose(0, 150)),
            (None, noisy_rows[0][1]),
            (1, None),
        ],
    )
    filtered_df = quality.filter_resampled(docs, labels, k=61)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [*clean_rows, (None, prose(0, 150))]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_all_non_blank_rows_when_labels_are_empty(spark, rows):
    resampled_df = quality.resample_documents(
        documents(spark, rows), make_labels_df(spark, [])
    )
    expected = [(doc_id, 0.0, bool((text or "").strip())) for doc_id, text in rows]
    assert_rows_equal(resampled_df.select("doc_id", "log_weight", "kept"), expected)


def test_importance_weight_equals_likelihood_ratio(spark):
    docs = documents(spark, [(1, "a b"), (2, "a c"), (3, "c")])
    log_ratios = quality.fit_log_ratios(
        docs, make_labels_df(spark, [(1, 1), (1, 1), (2, 0)])
    )

    def log_ratio(target_count, corpus_count):
        return math.log((target_count + 10) / (0.4 * corpus_count + 10))

    expected = [
        (1, 2 * log_ratio(1, 2) + 2 * log_ratio(1, 1)),
        (2, 2 * log_ratio(1, 2) + log_ratio(0, 2) + log_ratio(0, 1)),
        (3, log_ratio(0, 2) + log_ratio(0, 1)),
    ]
    assert_rows_equal(
        quality.importance_weights(docs, log_ratios).select("doc_id", "log_weight"),
        expected,
    )


def test_samples_k_rows_in_proportion_to_weight(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_log_ratios", lambda *_: np.full(16, math.log(3) / 2)
    )
    docs = documents(spark, [(n, "a b" if n % 2 else "a") for n in range(20_000)])
    sample = (
        quality.resample_documents(docs, make_labels_df(spark, []), k=1000)
        .filter("kept")
        .toArrow()
    )
    assert sorted(sample["rank"].to_pylist()) == list(range(1, 1001))
    assert np.mean(sample["doc_id"].to_numpy() % 2) == pytest.approx(0.75, abs=0.04)
