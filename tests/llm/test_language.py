"""Test the forward algorithm against exhaustive segmentation and check held-out accuracy."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from termtide.llm import language, queries
from termtide.llm.pieces import Lattice, PieceVocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
OTHER_SYLLABLES = ("sch", "ung", "ein", "keit", "ber", "zü")


def segmentations(text, piece_ids):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in piece_ids or end == 1:
            yield from (
                [piece_ids.get(text[:end], 0), *rest]
                for rest in segmentations(text[end:], piece_ids)
            )


@pytest.fixture(scope="module")
def model(spark, model_path):
    rows = [(n, prose(n, 50), "aa") for n in range(20)] + [
        (20, None, "aa"),
        (21, "none", None),
    ]
    rows += [(None, prose(n, 50, OTHER_SYLLABLES), "bb") for n in range(20)]
    return language.fit_languages(
        documents(spark, rows, LABELLED_SCHEMA), model_path, 10
    )


def test_likelihood_sums_over_all_segmentations(model_path):
    log_probs = np.random.default_rng(1).normal(-3, 1, (32_000, 2)).astype(np.float32)
    scorer = language.LanguageScorer(
        Path(model_path).read_bytes(), ["a", "b"], [0, 0], log_probs
    )
    paths = list(segmentations("▁the▁rain,\nthere", scorer.vocabulary.ids))
    expected = np.log(
        sum(np.exp(log_probs[path].sum(axis=0, dtype=float)) for path in paths)
    )
    assert len(paths) > 1000
    assert scorer.log_likelihoods(pa.array(["The rain,\nthere"]))[0] == pytest.approx(
        expected
    )


def test_expected_counts_weight_segmentations_by_posterior(model_path):
    vocabulary = PieceVocabulary(Path(model_path).read_bytes())
    text_counts = {"▁there": 3, "aaaa": 1}
    log_probs = np.random.default_rng(2).normal(-3, 1, 32_000)
    expected = np.zeros(32_000)
    for text, count in text_counts.items():
        paths = list(segmentations(text, vocabulary.ids))
        path_weights = [math.exp(log_probs[path].sum()) for path in paths]
        for path, weight in zip(paths, path_weights):
            np.add.at(expected, path, count * weight / sum(path_weights))
    lattice = Lattice(vocabulary, list(text_counts))
    assert np.allclose(
        language.expected_counts(lattice, log_probs, list(text_counts.values())),
        expected,
    )


def test_held_out_accuracy_without_label_leakage(spark, supplied_dir, tmp_path):
    docs_df = queries.read(spark, supplied_dir, "documents")
    masked_label = expr("if(crc32(string(doc_id)) % 4 = 2, 'held out', lang)")
    docs_df.withColumn("lang", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.score.between(0, 1).all()


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, "12 345 !?")], []], ids=["odd", "empty"]
)
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    predictions_df = language.identify_languages(documents(spark, rows), model)
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    is_undetermined = expr("lang_pred = 'und' AND score = 0")
    actual_df = predictions_df.select(
        "doc_id", col("lang_pred").isin("aa", "bb"), is_undetermined
    )
    assert_rows_equal(
        actual_df,
        [(doc_id, has_letter, not has_letter) for doc_id, has_letter in letter_flags],
    )


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    docs_df = documents(
        spark, [(1, prose(99, 9)), (2, prose(99, 9, OTHER_SYLLABLES)), (3, None)]
    )
    assert_rows_equal(
        language.filter_by_language(docs_df, model),
        collect_rows(docs_df.where("doc_id < 3")),
    )
    assert_rows_equal(
        language.filter_by_language(docs_df, model, ["bb"]).select("doc_id"), [(2,)]
    )


def test_ties_are_broken_alphabetically(spark, model_path):
    docs_df = documents(spark, [(1, "a", "zz"), (2, "a", "yy")], LABELLED_SCHEMA)
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df, model_path, passes=1)
    )
    assert_rows_equal(predictions_df, [(1, "yy", 0.5), (2, "yy", 0.5)])


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model_path
):
    docs_df = documents(spark, [(1, "text", None), (2, "12", None)], LABELLED_SCHEMA)
    model = language.fit_languages(docs_df, model_path)
    assert_rows_equal(
        language.identify_languages(docs_df, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(
        language.filter_by_language(docs_df, model).select("doc_id"), [(1,)]
    )
