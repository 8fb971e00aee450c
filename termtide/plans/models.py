"""Queries that build, save and evaluate the full-corpus relevance model."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.build import build_model, build_model_from_files
from termtide.operators import evaluation, model
from termtide.operators.mail import drop_empty_bodies
from termtide.operators.weighting import hash_bodies
from termtide.scaling.scratch import new_scratch_path
from termtide.settings import DEFAULT_MODEL, LATEST_MODEL, ModelSettings
from termtide.sources.models import SavedArtifact
from termtide.sources.tables import read_table, table_path

WINDOW_SIZES = (100, 500, 5_000, 50_000, 500_000)


def save_and_reload_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_MODEL
) -> SavedArtifact:
    """Build the corpus model, save it to a new scratch directory and reload it."""
    documents = read_table(spark, data_dir, "corpus_docs")
    return build_model(documents, new_scratch_path(spark, "model"), settings)


def relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model: full-corpus hashed TF-IDF, summed over the first document window."""
    return save_and_reload_model(spark, data_dir).rows.select("bucket", "score")


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the relevance model and return its scores with all stored metadata."""
    return save_and_reload_model(spark, data_dir).rows


def relevance_model_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved latest-window model with its feature count, window size and corpus size."""
    model_df = save_and_reload_model(spark, data_dir, LATEST_MODEL).rows
    return model_df.select("bucket", "score", "num_features", "window_size", "n_docs")


def relevance_model_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a model from the plain-text corpus files and return its scores."""
    corpus_path = table_path(data_dir, "corpus_files")
    model_path = new_scratch_path(spark, "model")
    return build_model_from_files(spark, corpus_path, model_path).rows.select(
        "bucket", "score"
    )


def relevance_model_from_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model from raw text in a single job, without persisting a corpus."""
    bodies = read_table(spark, data_dir, "documents").withColumnRenamed("text", "body")
    return model.relevance_model(drop_empty_bodies(bodies), hasher=hash_bodies).drop(
        "n_docs"
    )


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the model's entry counts, density and probe term scores."""
    scores = model.relevance_model(read_table(spark, data_dir, "corpus_docs"))
    return scores.agg(*model.model_metric_columns())


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with different window sizes against the full-corpus model."""
    return evaluation.compare_window_sizes(
        read_table(spark, data_dir, "corpus_docs"), WINDOW_SIZES
    )


def evaluate_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the first-window and latest-window models rank reader-labeled documents."""
    labels = read_table(spark, data_dir, "reader_marks")
    return evaluation.compare_window_sides(
        read_table(spark, data_dir, "corpus_docs"), labels
    )
