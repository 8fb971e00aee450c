"""End-to-end update cycles on a stored corpus seeded with the documents in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs import update
from termtide.plans.corpus import create_imported_corpus
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.models import load_account_models, load_model
from termtide.sources.tables import read_table, table_path


def update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one update cycle over the entire mail folder and return the saved model."""
    corpus = create_imported_corpus(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    update.run_update(
        spark, table_path(data_dir, "mail_messages"), corpus.path, model_path
    )
    return load_model(spark, model_path).rows.select("bucket", "score")


def update_cycle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one update cycle per fetched batch and return the reports."""
    corpus = create_imported_corpus(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    messages = read_table(spark, data_dir, "mail_messages")
    return update.run_update_per_batch(messages, corpus, model_path)


def update_account_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one update per account, using its own folder and window, and return the saved models."""
    corpus = create_imported_corpus(spark, data_dir)
    models_path = new_scratch_path(spark, "account-models")
    messages = read_table(spark, data_dir, "mail_messages")
    accounts = read_table(spark, data_dir, "mail_accounts")
    update.run_account_updates(messages, accounts, corpus, models_path)
    return load_account_models(spark, models_path).rows.select(
        "account_id", "bucket", "score"
    )
