"""Queries on the corpus vocabulary and the effects of feature hashing."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.loads import VocabularySketches
from termtide.operators import vocabulary
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table

HASH_WIDTHS = (1_000, 1 << 16, 1 << 18, 1 << 20, 1 << 24)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_docs")


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with its bucket and counts, for interpreting a hashed model."""
    return vocabulary.term_dictionary(_read_documents(spark, data_dir))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in at least 1% of documents, which dominate a model without stop word removal."""
    frequent = vocabulary.frequent_terms(_read_documents(spark, data_dir), one_in=100)
    return frequent.withColumnRenamed("term_df", "approx_docs")


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and occupied bucket counts after each batch from stored sketches."""
    sketches = VocabularySketches(spark, new_scratch_path(spark, "vocabulary"))
    sketches.merge(_read_documents(spark, data_dir))
    return sketches.growth()


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets shared by multiple distinct terms."""
    return vocabulary.hash_collisions(_read_documents(spark, data_dir))


def hash_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hash collisions across vector sizes to help choose the number of buckets."""
    return vocabulary.compare_hash_widths(_read_documents(spark, data_dir), HASH_WIDTHS)


def unhashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unhashed per-term model scores alongside the hashed scores."""
    return vocabulary.unhashed_model(_read_documents(spark, data_dir))


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each lookup term does or does not receive a score."""
    lookups = read_table(spark, data_dir, "term_lookups")
    return vocabulary.explain_lookups(_read_documents(spark, data_dir), lookups)
