"""Validate trained models against dense linear algebra, synthetic data and held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from termtide import ModelSettings
from termtide.learning import classifier, clusters, themes, topics
from termtide.learning.matrix import NotConvergedError
from termtide.plans import learning
from termtide.sources import models
from termtide.sources.tables import read_table
from tests import plain
from tests.samples import at
from tests.support import assert_rows_equal, make_corpus_df, make_df, collect_rows


class DenseTfidfMatrix:
    """Dense TF-IDF matrix of the given texts, with one column per bucket with positive IDF."""

    def __init__(self, texts):
        idf = {
            bucket: weight for bucket, weight in plain.idf(texts).items() if weight > 0
        }
        self.buckets = sorted(idf)
        column_by_bucket = {
            bucket: column for column, bucket in enumerate(self.buckets)
        }
        self.weights = np.zeros((len(texts), len(idf)))
        for row, text in enumerate(texts):
            for bucket in plain.counts(text).keys() & idf.keys():
                self.weights[row, column_by_bucket[bucket]] = (
                    plain.counts(text)[bucket] * idf[bucket]
                )
        self.nonzero = self.weights.any(axis=1)
        self.weights = self.weights[self.nonzero]
        self.units = self.weights / np.linalg.norm(self.weights, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def dense(data_dir):
    return DenseTfidfMatrix(plain.texts(plain.corpus(data_dir)))


def check_themes(themes_df, dense):
    themes_pdf = themes_df.orderBy("theme", "bucket").toPandas()
    top_eigenvalues = np.linalg.eigvalsh(dense.units @ dense.units.T)[::-1][:10]
    n_themes = np.count_nonzero(top_eigenvalues > 1e-9)
    assert list(themes_pdf.theme) == [
        theme + 1 for theme in range(n_themes) for _ in dense.buckets
    ]
    assert list(themes_pdf.bucket) == dense.buckets * n_themes
    loadings = themes_pdf.loading.to_numpy(float).reshape(n_themes, len(dense.buckets))
    strengths = themes_pdf.groupby("theme").strength.first().to_numpy()
    assert loadings @ loadings.T == pytest.approx(np.eye(n_themes), abs=1e-9)
    assert strengths == pytest.approx(((dense.units @ loadings.T) ** 2).sum(axis=0))
    assert list(strengths) == sorted(strengths, reverse=True)
    assert strengths.sum() >= 0.98 * top_eigenvalues.sum()


def check_clusters(clusters_df, dense):
    """Validate the clusters and return mean similarity relative to a single-cluster baseline."""
    clusters_pdf = clusters_df.orderBy("doc_id").toPandas()
    assert (
        list(clusters_pdf.cluster_id.notna())
        == list(clusters_pdf.similarity.notna())
        == list(dense.nonzero)
    )
    if not dense.nonzero.any():
        return None
    labels = clusters_pdf.cluster_id.dropna().to_numpy(int)
    similarity = clusters_pdf.similarity.dropna()
    vector_hashes = [hash(vector.round(9).tobytes()) for vector in dense.units]
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    assert set(cluster_ids) <= set(range(10))
    assert len(cluster_ids) == min(10, len(set(vector_hashes)))
    assert len(set(zip(vector_hashes, labels))) == len(set(vector_hashes))
    centroids = np.eye(len(cluster_ids))[labels].T @ dense.units
    cosines = dense.units @ centroids.T / np.linalg.norm(centroids, axis=1)
    assert list(similarity) == pytest.approx(cosines[np.arange(len(labels)), labels])
    assert np.mean(cosines.max(axis=1) <= similarity + 0.001) >= 0.99
    return similarity.sum() / np.linalg.norm(dense.units.sum(axis=0))


def test_latent_themes(spark, data_dir, dense):
    check_themes(learning.latent_themes(spark, data_dir), dense)


@pytest.mark.parametrize(
    "texts", [["aaa bbb", "aaa bbb", "ccc ddd eee", None], ["alone"]]
)
def test_theme_count_is_capped_at_matrix_rank(spark, tmp_path, texts):
    check_themes(
        themes.learn_themes(make_corpus_df(spark, texts), str(tmp_path)),
        DenseTfidfMatrix(texts),
    )
    idf_df = models.load_idf(spark, str(tmp_path)).rows
    assert_rows_equal(idf_df.select("bucket", "idf"), plain.idf(texts).items())


def test_cluster_documents(spark, data_dir, dense):
    similarity_ratio = check_clusters(
        learning.cluster_documents(spark, data_dir), dense
    )
    assert len(dense.units) < 2000 or similarity_ratio >= 1.5


@pytest.mark.parametrize("n_different", [3, 10, 11])
def test_no_cluster_is_empty_given_enough_distinct_vectors(
    spark, tmp_path, n_different
):
    texts = (
        ["aaa bbb"] * 50
        + ["aaa aaa bbb bbb", ""]
        + [f"word{n}" for n in range(1, n_different)]
    )
    check_clusters(
        clusters.cluster_documents(make_corpus_df(spark, texts), str(tmp_path)),
        DenseTfidfMatrix(texts),
    )
    centroids_df = models.load(spark, str(tmp_path), "centres").rows
    assert centroids_df.select("cluster_id").distinct().count() == min(n_different, 10)


def test_relevance_propagation_matches_dense_reference(spark, data_dir, dense):
    edge_weights = dense.weights
    seed_scores = edge_weights[: np.count_nonzero(dense.nonzero[:500])].sum(axis=0)
    mass = initial_mass = seed_scores / seed_scores.sum()
    for _ in range(10):
        doc_mass = edge_weights @ (mass / edge_weights.sum(axis=0))
        mass = (
            edge_weights.T @ (doc_mass / edge_weights.sum(axis=1)) + initial_mass
        ) / 2
    expected = [
        (bucket, share) for bucket, share in zip(dense.buckets, mass) if share > 0
    ]
    assert_rows_equal(learning.spread_relevance(spark, data_dir), expected)


def test_every_document_gets_a_probability_based_only_on_text(spark, data_dir):
    subsets = {
        label["doc_id"]: (
            "train" if label["marked_at"] < learning.HOLDOUT_START else "test"
        )
        for label in plain.table(data_dir, "reader_marks")
        if label["relevant"] is not None
    }
    documents = plain.corpus(data_dir)
    probability_by_text = {}
    rows = learning.learn_relevance(spark, data_dir).orderBy("doc_id").collect()
    for doc, (doc_id, subset, probability) in zip(documents, rows, strict=True):
        assert (doc_id, subset) == (doc["doc_id"], subsets.get(doc_id, "unmarked"))
        assert (
            0
            <= probability
            == probability_by_text.setdefault(doc["text"], probability)
            <= 1
        )


def test_classifier_meets_holdout_auc_without_label_leakage(
    spark, supplied_dir, tmp_path
):
    documents = read_table(spark, supplied_dir, "corpus_docs")
    labels_df = read_table(spark, supplied_dir, "reader_marks")
    cutoff = learning.HOLDOUT_START
    predictions_df = classifier.train_relevance_classifier(
        documents, labels_df, f"{tmp_path}/a", cutoff
    )
    holdout_pdf = (
        predictions_df.where("subset = 'test'").join(labels_df, "doc_id").toPandas()
    )
    positives, negatives = (
        holdout_pdf.probability[holdout_pdf.relevant == v].to_numpy()
        for v in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/a/quality"),
        [(len(positives), len(negatives), auc)],
    )

    flipped_df = labels_df.withColumn(
        "relevant", col("relevant") == (col("marked_at") < cutoff)
    )
    retrained_df = classifier.train_relevance_classifier(
        documents, flipped_df, f"{tmp_path}/b", cutoff
    )
    assert_rows_equal(retrained_df, collect_rows(predictions_df))


def test_every_document_has_a_valid_topic_distribution(spark, data_dir):
    mixtures = learning.topic_mixtures(spark, data_dir).groupBy("doc_id")
    totals_df = mixtures.agg(
        count_distinct("topic"), F.sum("share"), F.min("share") >= 0
    )
    assert_rows_equal(
        totals_df, [(doc["doc_id"], 10, 1.0, True) for doc in plain.corpus(data_dir)]
    )


def test_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(1)
    topic_words = [
        [f"{subject}{n}" for n in range(15)] for subject in ("sail", "cook", "code")
    ]
    texts = [" ".join(rng.choices(topic_words[n % 3], k=20)) for n in range(150)]
    mixtures_df = topics.topic_mixtures(
        make_corpus_df(spark, texts), str(tmp_path), count=3
    )
    dominant = mixtures_df.where("share > 0.9").collect()
    assert len(dominant) == len(texts)
    assert len({(row.doc_id % 3, row.topic) for row in dominant}) == 3
    assert {row.topic for row in dominant} == {0, 1, 2}
    topics_df = models.load(spark, str(tmp_path), "topics").rows
    assert_rows_equal(
        topics_df.groupBy("topic").sum("probability"),
        [(topic, 1.0) for topic in range(3)],
    )


def learn_from_marks(documents, path, **options):
    labels_df = make_df(
        documents.sparkSession, "reader_marks", [(n, at(0), n < 3) for n in range(6)]
    )
    return classifier.train_relevance_classifier(
        documents, labels_df, path, at(1), **options
    )


@pytest.mark.parametrize(
    ("learn", "name"),
    [
        (themes.learn_themes, "themes"),
        (clusters.cluster_documents, "centres"),
        (topics.topic_mixtures, "topics"),
        (learn_from_marks, "weights"),
    ],
)
def test_fit_supports_large_num_features_and_raises_if_not_converged(
    spark, tmp_path, learn, name
):
    documents = make_corpus_df(
        spark, [f"word{n} word{n // 2} word{n // 3}" for n in range(12)]
    )
    settings = ModelSettings(num_features=1 << 24)
    learn(documents, f"{tmp_path}/whole", settings=settings)
    n_passes = models.load(spark, f"{tmp_path}/whole", name).facts["n_passes"]
    with pytest.raises(NotConvergedError):
        learn(documents, f"{tmp_path}/cut", settings=settings, max_passes=n_passes - 1)
    assert not (tmp_path / "cut").exists()
