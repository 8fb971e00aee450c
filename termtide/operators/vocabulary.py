"""Vocabulary statistics and hash collision diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sort_array,
    when,
)

from termtide.functions import weights
from termtide.functions.terms import (
    hash_terms,
    lowercase,
    string_hash,
    term_bucket,
    tokens,
)
from termtide.operators.counting import explode_partial_counts
from termtide.operators.model import relevance_model
from termtide.operators.weighting import (
    hash_documents,
    explode_distinct_buckets,
    row_count_subquery,
    term_frequencies,
    tokenize_documents,
)
from termtide.operators.windows import select_corpus_window
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_MODEL, ModelSettings


def _explode_terms(documents: DataFrame, settings: ModelSettings) -> DataFrame:
    """Explode documents into one ``term`` row per token."""
    return documents.select(explode(tokens(col("text"), settings)).alias("term"))


def _term_document_frequencies(
    documents: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Count the documents that contain each unhashed term, as ``term_df``."""
    distinct_terms = explode(array_distinct(tokens(col("text"), settings))).alias(
        "term"
    )
    return (
        repartition_small_input(documents)
        .select(distinct_terms)
        .groupBy("term")
        .agg(count("*").alias("term_df"))
    )


def term_dictionary(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return each term's bucket, token count, document count and first document id."""
    bucket = term_bucket(col("term"), settings.num_features).alias("bucket")
    return (
        explode_partial_counts(
            tokenize_documents(repartition_small_input(documents), settings),
            "tokens",
            "term",
        )
        .groupBy("term")
        .agg(
            F.sum("tf").alias("n_tokens"),
            F.sum("df").alias("n_docs"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .select("term", bucket, "n_tokens", "n_docs", "first_doc_id")
    )


def frequent_terms(
    documents: DataFrame, one_in: int, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return the terms found in at least one in ``one_in`` documents, with exact counts."""
    doc_freqs = _term_document_frequencies(documents, settings).withColumn(
        "n_docs", row_count_subquery(documents)
    )
    return doc_freqs.filter(col("term_df") * one_in >= col("n_docs"))


def hash_collisions(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Report the buckets with hash collisions and how much their document frequency is inflated."""
    collisions = (
        _term_document_frequencies(documents, settings)
        .withColumn("bucket", term_bucket(col("term"), settings.num_features))
        .groupBy("bucket")
        .agg(
            sort_array(collect_list("term")).alias("terms"),
            count("*").alias("n_terms"),
            F.max("term_df").alias("max_term_df"),
        )
        .filter("n_terms > 1")
    )
    # Terms are deduplicated per document before hashing, so tf counts a bucket's distinct terms.
    buckets = hash_terms(
        array_distinct(tokens(col("text"), settings)), settings.num_features
    )
    bucket_doc_freqs = (
        term_frequencies(
            repartition_small_input(documents).select(buckets.alias("buckets"))
        )
        .groupBy("bucket")
        .agg(count("*").alias("df"), count_if(col("tf") > 1).alias("n_mixed_docs"))
    )
    return collisions.join(bucket_doc_freqs.hint("merge"), "bucket").select(
        "bucket", "terms", "n_terms", "df", "max_term_df", "n_mixed_docs"
    )


def compare_hash_widths(
    documents: DataFrame, widths: Sequence[int], settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Count the terms and tokens affected by hash collisions at each vector width."""
    width_col = explode(lit(list(widths))).alias("num_features")
    buckets = (
        _explode_terms(repartition_small_input(documents), settings)
        .groupBy("term")
        .count()
        .select("count", string_hash(col("term")).alias("hash"))
        .select("count", "hash", width_col)
        .groupBy("num_features", pmod("hash", "num_features").alias("bucket"))
        .agg(count("*").alias("terms"), F.sum("count").alias("tokens"))
    )
    has_collision = col("terms") > 1
    all_widths = documents.sparkSession.range(1, numPartitions=1).select(width_col)
    return (
        buckets.unionByName(all_widths, allowMissingColumns=True)
        .groupBy("num_features")
        .agg(
            F.sum("terms").alias("n_terms"),
            count("bucket").alias("n_buckets"),
            F.sum(when(has_collision, col("terms"))).alias("n_colliding_terms"),
            F.sum(when(has_collision, col("tokens"))).alias("n_colliding_tokens"),
            F.max("terms").alias("max_terms"),
        )
        .fillna(0)
    )


def unhashed_model(
    documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return each term in the window with its unhashed score and its bucket's score."""
    window_terms = _explode_terms(select_corpus_window(documents, settings), settings)
    unhashed_score = col("window_tf") * weights.idf(
        row_count_subquery(documents), col("term_df")
    )
    term_scores = (
        window_terms.groupBy("term")
        .agg(count("*").alias("window_tf"))
        .join(_term_document_frequencies(documents, settings).hint("merge"), "term")
        .withColumns(
            {
                "bucket": term_bucket(col("term"), settings.num_features),
                "score": unhashed_score,
            }
        )
    )
    hashed_scores = relevance_model(documents, settings).selectExpr(
        "bucket", "score AS hashed_score"
    )
    return lookup_join(
        term_scores, hashed_scores, ["bucket"], at_most=settings.num_features
    ).select("term", "bucket", "window_tf", "term_df", "score", "hashed_score")


def explain_lookups(
    documents: DataFrame, lookups: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Label each lookup term with an ``outcome`` that explains why it is or is not scored."""
    term = col("term")
    lookup_terms = (
        lookups.filter(term.isNotNull())
        .groupBy("term")
        .agg(count_distinct("lookup_id").alias("n_lookups"))
        .withColumns(
            {
                "bucket": term_bucket(term, settings.num_features),
                "token": lowercase(term),
            }
        )
    )
    window_docs = select_corpus_window(documents, settings)
    vocabulary = (
        _explode_terms(repartition_small_input(documents), settings)
        .withColumn("in_window", lit(False))
        .union(_explode_terms(window_docs, settings).withColumn("in_window", lit(True)))
        .groupBy(term.alias("token"))
        .agg(F.max("in_window").alias("in_window"))
    )
    scored_buckets = (
        explode_distinct_buckets(hash_documents(window_docs, settings))
        .select("bucket")
        .distinct()
    )
    outcome = (
        when(col("in_window") & (term == col("token")), "hit")
        .when(col("is_scored"), "collision")
        .when(col("in_window"), "wrong_case")
        .when(~col("in_window"), "outside_window")
        .otherwise("unknown")
    )
    return lookup_join(
        lookup_terms.join(vocabulary.hint("merge"), "token", "left"),
        scored_buckets.withColumn("is_scored", lit(True)),
        ["bucket"],
        "left",
        at_most=settings.num_features,
    ).select("term", "bucket", "n_lookups", outcome.alias("outcome"))
