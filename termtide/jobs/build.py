"""Build models from a corpus, overwriting any model already saved at the output path."""

from pyspark.sql import DataFrame, SparkSession

from termtide.operators.accounts import account_models
from termtide.operators.history import model_history
from termtide.operators.model import relevance_model
from termtide.settings import DEFAULT_MODEL, LATEST_MODEL, ModelSettings
from termtide.sources import models, tables
from termtide.sources.models import SavedArtifact
from termtide.sources.text_files import read_text_corpus


def build_model(
    documents: DataFrame,
    model_path: str,
    settings: ModelSettings = DEFAULT_MODEL,
    order_by: str = "doc_id",
) -> SavedArtifact:
    """Build and save a relevance model from a DataFrame of documents."""
    return models.save_model(
        relevance_model(documents, settings, order_by), model_path, settings
    )


def build_model_from_files(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    settings: ModelSettings = DEFAULT_MODEL,
) -> SavedArtifact:
    """Build and save a model from a directory of text files or a Parquet table of such files."""
    documents = read_text_corpus(spark, corpus_path)
    prune_by = "file_id" if tables.is_table(corpus_path) else None
    model = relevance_model(documents, settings, "position", prune_by=prune_by)
    return models.save_model(model, model_path, settings)


def build_account_models(
    documents: DataFrame,
    accounts: DataFrame,
    path: str,
    settings: ModelSettings = DEFAULT_MODEL,
) -> SavedArtifact:
    """Build and save one model per mailbox, using each mailbox's window size."""
    return models.save_account_models(
        account_models(documents, accounts, settings), path, settings
    )


def backfill_history(
    documents: DataFrame, path: str, settings: ModelSettings = LATEST_MODEL
) -> SavedArtifact:
    """Build and save a model snapshot per batch, clustered by ``batch_id`` for fast lookups."""
    history = model_history(documents, settings).repartition("batch_id")
    return models.save(
        history.sortWithinPartitions("batch_id"), path, "history", settings
    )
