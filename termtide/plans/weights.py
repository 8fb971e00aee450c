"""Queries for each step of the pipeline from corpus text to TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from termtide.functions import terms, vectors
from termtide.jobs.loads import BucketCounts, split_into_loads
from termtide.operators import weighting
from termtide.operators.counting import with_counts
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import new_scratch_path
from termtide.settings import DEFAULT_MODEL, MIN_TOKEN_LENGTH, NUM_FEATURES
from termtide.sources import models
from termtide.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_docs")


def fit_and_save_idf(spark: SparkSession, data_dir: str) -> str:
    """Fit IDF weights on the corpus, save them to a new scratch directory and return its path."""
    documents = _read_documents(spark, data_dir)
    path = new_scratch_path(spark, "weights")
    models.save_idf(
        weighting.fit_idf(documents), path, DEFAULT_MODEL, documents.count()
    )
    return path


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the text of each document."""
    text = terms.lowercase(col("text"))
    return _read_documents(spark, data_dir).select("doc_id", text.alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document on spaces without filtering any tokens."""
    words = terms.split_words(col("text"))
    return _read_documents(spark, data_dir).select("doc_id", words.alias("words"))


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens that meet the minimum length, preserving case."""
    words = terms.drop_short(terms.split_words(col("text")), MIN_TOKEN_LENGTH)
    return _read_documents(spark, data_dir).select("doc_id", words.alias("words"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens, in order, and its token count."""
    tokenized = weighting.tokenize_documents(
        repartition_small_input(_read_documents(spark, data_dir))
    )
    return tokenized.select(
        "doc_id", "tokens", size("tokens").cast("long").alias("n_tokens")
    )


def term_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's tokens to buckets, preserving token order."""
    return weighting.hash_documents(
        repartition_small_input(_read_documents(spark, data_dir)).select(
            "doc_id", "text"
        )
    )


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hashed term frequencies as a sparse vector."""
    bucket_counts = with_counts(term_bucket(spark, data_dir), "buckets")
    vector = vectors.sparse_vector(lit(NUM_FEATURES), col("buckets"), col("counts"))
    return bucket_counts.select("doc_id", *vectors.vector_fields(vector))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each bucket present in the corpus."""
    return weighting.fit_idf(_read_documents(spark, data_dir))


def merge_idf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``fit_idf`` weights incrementally by merging each load into stored counts."""
    counts = BucketCounts(spark, new_scratch_path(spark, "counts"))
    for load in split_into_loads(_read_documents(spark, data_dir)):
        counts.merge(load)
    return counts.read()


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each bucket present in each document."""
    return weighting.tfidf(_read_documents(spark, data_dir))


def sparse_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tfidf`` weights as one sparse vector per document with at least one token."""
    doc_vectors = weighting.tfidf_vectors(_read_documents(spark, data_dir))
    return doc_vectors.select("doc_id", *vectors.vector_fields(col("vec")))


def apply_saved_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for new message bodies using previously fitted and saved IDF weights."""
    saved_idf = models.load_idf(spark, fit_and_save_idf(spark, data_dir), NUM_FEATURES)
    bodies = repartition_small_input(read_table(spark, data_dir, "mail_bodies"))
    frequencies = weighting.term_frequencies(
        weighting.hash_bodies(bodies, saved_idf.settings)
    )
    weighted = weighting.apply_idf(
        frequencies, saved_idf.rows, saved_idf.facts["n_docs"], NUM_FEATURES
    )
    return weighted.select("body_id", "bucket", "tf", "tfidf", "unseen")
