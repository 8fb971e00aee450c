"""Queries on how the latest-window model changed from batch to batch."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.build import backfill_history
from termtide.operators import history
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return a snapshot of the model after each batch."""
    documents = read_table(spark, data_dir, "corpus_docs")
    return backfill_history(documents, new_scratch_path(spark, "history")).rows.drop(
        "n_docs"
    )


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms with the largest relevance gain in each batch."""
    return history.rising_terms(read_table(spark, data_dir, "corpus_docs"), k=20)


def point_in_time_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical lookup against the model as of its lookup time."""
    return history.score_terms_as_of(
        read_table(spark, data_dir, "corpus_docs"),
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "term_lookups"),
    )
