"""Queries on sparse vectors from external sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide.functions.vectors import vector_fields
from termtide.jobs import quarantine
from termtide.operators import vectors
from termtide.scaling.scratch import new_scratch_path
from termtide.settings import PROBE_TERMS
from termtide.sources.tables import read_table


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_vectors")


def unpack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid vectors into their stored entries and quarantine invalid vectors."""
    entries = quarantine.unpack_vectors(
        _read_vectors(spark, data_dir), new_scratch_path(spark, "vectors")
    )
    return entries.drop("account_id")


def sparse_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each vector pair, or an error status if the pair cannot be added."""
    sums = vectors.add_pairs(read_table(spark, data_dir, "vector_pairs"))
    return sums.select("pair_id", "status", *vector_fields(col("vec")))


def sparse_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the probe term weights in each valid vector, regardless of vector size."""
    probe_weights = vectors.lookup_term_weights(
        _read_vectors(spark, data_dir), list(PROBE_TERMS.values())
    )
    return probe_weights.drop("account_id")


def sum_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid vectors by account and vector size."""
    return vectors.sum_vectors(_read_vectors(spark, data_dir), ["account_id"])
