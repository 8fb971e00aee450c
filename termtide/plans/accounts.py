"""Queries on per-account models."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.build import build_account_models
from termtide.operators import accounts, similarity
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table


def read_documents_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the corpus documents and the account settings."""
    return read_table(spark, data_dir, "corpus_docs"), read_table(
        spark, data_dir, "mail_accounts"
    )


def account_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return each account's model, using its own corpus and window size."""
    path = new_scratch_path(spark, "account-models")
    saved_models = build_account_models(
        *read_documents_and_accounts(spark, data_dir), path
    )
    return saved_models.rows.select("account_id", "bucket", "score")


def account_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density and probe scores of each account's model."""
    return accounts.account_model_stats(*read_documents_and_accounts(spark, data_dir))


def top_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 20 most relevant buckets, each labelled with a term."""
    return accounts.top_model_terms(*read_documents_and_accounts(spark, data_dir), k=20)


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each account's first and latest windows to detect stale models."""
    return accounts.model_drift(*read_documents_and_accounts(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five nearest neighbours by model similarity."""
    models = accounts.account_models(*read_documents_and_accounts(spark, data_dir))
    return similarity.similar_accounts(models, k=5)
