"""Machine learning queries that model the corpus beyond a single relevance vector."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from termtide.learning import classifier, clusters, spreading, themes, topics
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table

HOLDOUT_START = datetime(2024, 2, 15, tzinfo=timezone.utc)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_docs")


def spread_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate model scores to terms outside the window through document co-occurrence."""
    return spreading.propagate_relevance(_read_documents(spark, data_dir))


def latent_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten latent components of the documents' TF-IDF vectors."""
    return themes.learn_themes(
        _read_documents(spark, data_dir), new_scratch_path(spark, "themes")
    )


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of ten clusters, with its cosine similarity to the centroid."""
    path = new_scratch_path(spark, "clusters")
    return clusters.cluster_documents(_read_documents(spark, data_dir), path)


def learn_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reader labels and predict each document's probability of being relevant."""
    labels = read_table(spark, data_dir, "reader_marks")
    path = new_scratch_path(spark, "classifier")
    return classifier.train_relevance_classifier(
        _read_documents(spark, data_dir), labels, path, HOLDOUT_START
    )


def topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distribution over ten topics."""
    return topics.topic_mixtures(
        _read_documents(spark, data_dir), new_scratch_path(spark, "topics")
    )
