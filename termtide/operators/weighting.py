"""Hashed term frequencies and inverse document frequencies.

A *hashed* table has one row per document and a ``buckets`` column with each token's hash bucket.
Per-document counts are computed within the row, so only per-bucket totals are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    size,
)

from termtide.functions import vectors, weights
from termtide.functions.terms import body_buckets, term_bucket, text_buckets, tokens
from termtide.operators.counting import explode_counts, with_counts
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_MODEL, DEFAULT_RULES, CleaningRules, ModelSettings

# Out-of-range sentinel bucket. When added to every document, its df equals the document count.
DOC_COUNT_BUCKET = -1


def tokenize_documents(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Tokenize the corpus ``text``, replacing it with ``tokens``."""
    return documents.withColumn("tokens", tokens(col("text"), settings)).drop("text")


def hash_documents(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Tokenize and hash the corpus ``text``, replacing it with ``buckets``."""
    return documents.withColumn("buckets", text_buckets(col("text"), settings)).drop(
        "text"
    )


def hash_bodies(
    bodies: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean, tokenize and hash the raw ``body``, replacing it with ``buckets``."""
    return bodies.withColumn(
        "buckets", body_buckets(col("body"), settings, rules)
    ).drop("body")


def explode_tokens(hashed_docs: DataFrame) -> DataFrame:
    """Explode ``buckets`` into one ``bucket`` row per token."""
    return hashed_docs.withColumn("bucket", explode("buckets")).drop("buckets")


def explode_distinct_buckets(
    hashed_docs: DataFrame, count_documents: bool = False
) -> DataFrame:
    """Return a row per document and distinct ``bucket``, optionally adding ``DOC_COUNT_BUCKET``."""
    distinct_buckets = array_distinct("buckets")
    distinct_buckets = (
        concat(distinct_buckets, lit([DOC_COUNT_BUCKET]))
        if count_documents
        else distinct_buckets
    )
    return hashed_docs.withColumn("bucket", explode(distinct_buckets)).drop("buckets")


def term_frequencies(hashed_docs: DataFrame) -> DataFrame:
    """Return a row per document and distinct ``bucket``, with its token count as ``tf``."""
    return explode_counts(hashed_docs, "buckets", "bucket")


def term_counts(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return a row per document and distinct ``term``, with ``tf`` and ``bucket``."""
    counts = explode_counts(tokenize_documents(documents, settings), "tokens", "term")
    return counts.withColumn("bucket", term_bucket(col("term"), settings.num_features))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.select(count("*")).scalar()


def with_idf(doc_freqs: DataFrame, n_docs: Column) -> DataFrame:
    """Add ``n_docs`` and ``idf`` to rows that have a document frequency ``df``."""
    return doc_freqs.withColumn("n_docs", n_docs.cast("long")).withColumn(
        "idf", weights.idf(col("n_docs"), col("df"))
    )


def document_frequencies(hashed_docs: DataFrame, *group_by: str) -> DataFrame:
    """Count the documents that contain each bucket, as ``df``."""
    return (
        explode_distinct_buckets(hashed_docs)
        .groupBy(*group_by, "bucket")
        .agg(count("*").alias("df"))
    )


def fit_idf(documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Compute ``(bucket, df, n_docs, idf)``. ``n_docs`` includes documents without tokens."""
    doc_freqs = document_frequencies(
        hash_documents(repartition_small_input(documents), settings)
    )
    return with_idf(doc_freqs, row_count_subquery(documents))


def apply_idf(
    term_freqs: DataFrame, idf: DataFrame, n_docs: int, num_features: int
) -> DataFrame:
    """Add ``tfidf`` to ``bucket, tf`` rows from outside the corpus that ``idf`` was fitted on.

    Buckets missing from the corpus are flagged as ``unseen`` and use a document frequency of zero.
    """
    idf_lookup = idf.select("bucket", "idf")
    weight = coalesce("idf", weights.idf(lit(n_docs).cast("long"), lit(0)))
    return (
        lookup_join(term_freqs, idf_lookup, ["bucket"], "left", at_most=num_features)
        .withColumns({"tfidf": col("tf") * weight, "unseen": col("idf").isNull()})
        .drop("idf")
    )


def tfidf(documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Compute ``(doc_id, bucket, tf, tfidf)``, with IDF fitted on the same documents."""
    term_freqs = term_frequencies(
        hash_documents(repartition_small_input(documents), settings)
    )
    idf = fit_idf(documents, settings).select("bucket", "idf")
    return lookup_join(
        term_freqs, idf, ["bucket"], at_most=settings.num_features
    ).select("doc_id", "bucket", "tf", (col("tf") * col("idf")).alias("tfidf"))


def tfidf_vectors(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Build a sparse TF-IDF ``vec`` for each document that has tokens, without exploding its row.

    The broadcast IDF weights have at most one entry per bucket.
    """
    idf_table = (
        fit_idf(documents, settings).select("bucket", "idf").toArrow().sort_by("bucket")
    )
    idf_broadcast = documents.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in idf_table]
    )

    # The function name is the UDF's name in query plans.
    @arrow_udf("array<double>")
    def compute_tfidf(doc_buckets: pa.Array, counts: pa.Array) -> pa.Array:
        buckets, idf = idf_broadcast.value
        values = (
            counts.flatten().to_numpy()
            * idf[np.searchsorted(buckets, doc_buckets.flatten())]
        )
        return pa.ListArray.from_arrays(
            doc_buckets.offsets.to_numpy() - doc_buckets.offsets[0].as_py(), values
        )

    bucket_counts = with_counts(
        hash_documents(repartition_small_input(documents), settings), "buckets"
    )
    weighted = bucket_counts.filter(size("buckets") > 0).withColumn(
        "tfidf", compute_tfidf("buckets", "counts")
    )
    vec = vectors.sparse_vector(
        lit(settings.num_features), col("buckets"), col("tfidf")
    )
    return weighted.select("doc_id", vec.alias("vec"))
