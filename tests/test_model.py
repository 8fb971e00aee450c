"""Tests for model building and persistence, using a corpus small enough to verify by hand."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, expr, lit

from termtide import ModelSettings
from termtide.jobs import build
from termtide.operators import weighting
from termtide.operators.accounts import account_models
from termtide.operators.model import model_metric_columns, relevance_model
from termtide.operators.scoring import score_terms
from termtide.operators.similarity import similar_accounts
from termtide.operators.windows import select_corpus_window
from termtide.plans import accounts, accounts_sql
from termtide.plans.models import relevance_model_from_bodies
from termtide.settings import DEFAULT_MODEL
from termtide.sources import models
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    make_corpus_df,
    make_df,
)

TEXTS = [
    "The Spark cluster spark",
    "the hadoop cluster",
    "the spark rocks ok",
    "the aan ac0",
]
# "aan" and "ac0" hash to the same bucket.
AAN = 96334
THE = 114801
SPARK = 586461
ROCKS = 683438
CLUSTER = 725498
HADOOP = 920613


def scores(model):
    return dict(model.select("bucket", "score").collect())


@pytest.mark.parametrize(
    ("side", "expected"),
    [
        ("first", {THE: 0.0, SPARK: 1.021651, CLUSTER: 1.021651, HADOOP: 0.916291}),
        ("latest", {AAN: 1.832581, THE: 0.0, SPARK: 0.510826, ROCKS: 0.916291}),
    ],
)
def test_scores_for_two_document_window(spark, side, expected):
    model = relevance_model(
        make_corpus_df(spark, TEXTS), ModelSettings(window_size=2, window_side=side)
    )
    assert scores(model) == pytest.approx(expected, abs=1e-6)


def test_document_without_tokens_counts_towards_idf_and_window_size(spark):
    model = relevance_model(
        make_corpus_df(spark, [None, "the", *TEXTS]), ModelSettings(window_size=2)
    )
    assert scores(model) == pytest.approx({THE: math.log(7 / 6)})


def test_model_metrics_include_zero_score_entries(spark):
    metrics = (
        relevance_model(make_corpus_df(spark, TEXTS))
        .agg(*model_metric_columns())
        .first()
    )
    assert metrics == pytest.approx((6, 5, 600 / 2**20, 1.532477, 0.0, 0.0), abs=1e-6)


@pytest.mark.parametrize("width", [1 << 20, 1000])
def test_term_frequencies_match_mllib_with_native_hash(spark, odd_dir, width):
    texts = plain.texts(plain.corpus(odd_dir))[:40]
    hashing_tf = spark._jvm.org.apache.spark.mllib.feature.HashingTF(
        width
    ).setHashAlgorithm("native")
    expected = []
    for doc_id, text in enumerate(texts):
        vector = hashing_tf.transform(plain.tokens(text))
        expected += [
            (doc_id, *entry) for entry in zip(vector.indices(), vector.values())
        ]
    hashed_df = weighting.hash_documents(
        make_corpus_df(spark, texts), ModelSettings(num_features=width)
    )
    assert_rows_equal(
        weighting.term_frequencies(hashed_df).select("doc_id", "bucket", "tf"), expected
    )


def test_idf_matches_mllib(spark, odd_dir):
    texts = plain.texts(plain.corpus(odd_dir))
    num_features = 1000
    vectors = [
        (Vectors.sparse(num_features, dict(plain.counts(text, num_features))),)
        for text in texts
    ]
    idf_model = IDF(inputCol="tf", outputCol="tfidf").fit(
        spark.createDataFrame(vectors, ["tf"])
    )
    weights = enumerate(zip(idf_model.docFreq, idf_model.idf))
    expected = [
        (bucket, doc_freq, len(texts), idf)
        for bucket, (doc_freq, idf) in weights
        if doc_freq
    ]
    assert_rows_equal(
        weighting.fit_idf(make_corpus_df(spark, texts), ModelSettings(num_features)),
        expected,
    )


def test_supplied_corpus_model_matches_known_values(spark, supplied_dir):
    model = scores(relevance_model_from_bodies(spark, supplied_dir))
    assert len(model) == 36_151
    assert sum(round(score, 6) for score in model.values()) == pytest.approx(
        554687.454, abs=1e-3
    )
    assert model[THE] == pytest.approx(3572.629839, abs=1e-6)


def test_scores_do_not_depend_on_partitioning(spark, odd_dir):
    documents = make_corpus_df(spark, plain.texts(plain.corpus(odd_dir)))
    coalesced_df = documents.coalesce(1)
    repartitioned_df = documents.repartition(13)
    assert scores(relevance_model(coalesced_df)) == scores(
        relevance_model(repartitioned_df)
    )


@pytest.mark.parametrize(
    ("side", "ids"), [("first", range(3000)), ("latest", range(2000, 5000))]
)
def test_large_windows(spark, side, ids):
    settings = ModelSettings(window_size=3000, window_side=side)
    assert_rows_equal(
        select_corpus_window(spark.range(5000), settings, "id"), [(n,) for n in ids]
    )


def test_similar_accounts_do_not_depend_on_block_size(spark, odd_dir):
    models_df = account_models(*accounts.read_documents_and_accounts(spark, odd_dir))
    neighbours_df = similar_accounts(models_df, 5, block_accounts=1)
    assert_matches_sql(neighbours_df, accounts_sql.SIMILAR_ACCOUNTS, odd_dir)


def test_save_overwrites_previous_model_and_persists_num_features(spark, tmp_path):
    settings = ModelSettings(num_features=1000, window_size=1, window_side="latest")
    build.build_model(make_corpus_df(spark, TEXTS), str(tmp_path))
    build.build_model(
        make_corpus_df(spark, ["other", "spark"]), str(tmp_path), settings
    )
    saved = models.load_model(spark, str(tmp_path))
    assert saved.settings == settings
    assert_rows_equal(saved.rows.select("bucket", "num_features"), [(365, 1000)])
    terms_df = make_df(spark, "term string", [("spark",), ("Spark",)])
    scored_df = score_terms(terms_df, saved.rows, saved.settings.num_features)
    assert_rows_equal(
        scored_df.select("term", "score"), [("spark", math.log(1.5)), ("Spark", 0.0)]
    )


def test_save_preserves_unrelated_files_in_output_path(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    build.build_model(make_corpus_df(spark, TEXTS), str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_failed_build_preserves_saved_model(spark, tmp_path):
    original_scores = scores(
        build.build_model(make_corpus_df(spark, TEXTS), str(tmp_path)).rows
    )
    failing_df = spark.range(3).select(
        col("id").alias("doc_id"), expr("string(1 / id) AS text")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        build.build_model(failing_df, str(tmp_path))
    assert scores(models.load_model(spark, str(tmp_path)).rows) == original_scores


@pytest.mark.parametrize(
    ("save", "load"),
    [
        (models.save_model, models.load_model),
        (models.save_account_models, models.load_account_models),
    ],
)
def test_failed_write_preserves_saved_rows(spark, tmp_path, save, load):
    df = spark.range(3).selectExpr("id AS account_id", "int(id) AS bucket")
    save(df.withColumn("score", lit(1.0)), str(tmp_path), DEFAULT_MODEL)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            save(
                df.withColumn("score", 1 / col("bucket")), str(tmp_path), DEFAULT_MODEL
            )
    assert scores(load(spark, str(tmp_path)).rows) == {0: 1.0, 1: 1.0, 2: 1.0}


def test_account_similarity_sums_over_common_and_rare_buckets(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((300, 900)) * (rng.random((300, 900)) < 3 / np.arange(1, 901))
    entries = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    models_df = make_df(spark, "account_id bigint, bucket int, score double", entries)
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    expected = [
        (account, rank, neighbour, cosines[neighbour])
        for account, cosines in enumerate(unit_vectors @ unit_vectors.T - np.eye(300))
        for rank, neighbour in enumerate(
            np.argsort(-cosines.round(6), kind="stable")[:5], 1
        )
    ]
    assert_rows_equal(similar_accounts(models_df, 5), expected)


def test_load_idf_rejects_mismatched_num_features(spark, tmp_path):
    models.save_idf(
        weighting.fit_idf(make_corpus_df(spark, TEXTS)), str(tmp_path), DEFAULT_MODEL, 4
    )
    assert models.load_idf(spark, str(tmp_path), 1 << 20).facts == {"n_docs": 4}
    with pytest.raises(ValueError, match="1048576 buckets, not 1000"):
        models.load_idf(spark, str(tmp_path), 1000)


def test_load_account_models_filters_by_account_id(spark, tmp_path):
    documents = make_corpus_df(spark, TEXTS, account_id=1).union(
        make_corpus_df(spark, TEXTS, 2, first_id=10)
    )
    accounts_df = make_df(spark, "mail_accounts", [(2, "two@mail.example", None, 1)])
    build.build_account_models(documents, accounts_df, str(tmp_path))
    model_df = models.load_account_models(spark, str(tmp_path), account_id=2).rows
    assert_rows_equal(
        model_df, [(2, *entry, 4, 1) for entry in plain.model(TEXTS, 1).items()]
    )


def test_backfill_overwrites_previous_output(spark, tmp_path):
    build.backfill_history(make_corpus_df(spark, TEXTS, batch_id=1), str(tmp_path))
    saved = build.backfill_history(
        make_corpus_df(spark, ["spark"], batch_id=2), str(tmp_path)
    )
    assert_rows_equal(saved.rows, [(2, SPARK, 0.0, 1)])
