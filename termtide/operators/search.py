"""TF-IDF document search and keyword extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    inline,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from termtide.functions import weights
from termtide.functions.terms import text_buckets
from termtide.operators.weighting import (
    fit_idf,
    hash_documents,
    term_counts,
    term_frequencies,
    explode_tokens,
    with_idf,
)
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import prefilter_top_k, top_k
from termtide.scaling.partitions import repartition_small_input, get_shuffle_partitions
from termtide.scaling.scratch import materialize
from termtide.settings import DEFAULT_MODEL, ModelSettings

_POSTING_KEY = ["account_id", "bucket"]


def document_keywords(
    documents: DataFrame, k: int, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return each document's top ``k`` terms, weighted by term count times bucket IDF."""
    terms = term_counts(repartition_small_input(documents), settings)
    idf = fit_idf(documents, settings).select("bucket", "idf")
    weighted = (
        lookup_join(terms, idf, ["bucket"], at_most=settings.num_features)
        .select("doc_id", "term", "tf", (col("tf") * col("idf")).alias("weight"))
        .withColumn("level", weights.quantize_score(col("weight")))
    )
    candidates = prefilter_top_k(
        weighted, k, "doc_id", [("level", "descending"), ("term", "ascending")]
    )
    top_terms = top_k(candidates, k, ["doc_id"], [desc("level"), "term"])
    return top_terms.select("doc_id", "rank", "term", "tf", "weight")


def _compute_query_idf(
    query_buckets: DataFrame, postings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add per-account ``df`` and ``idf`` to query buckets, dropping any absent from the account."""
    corpus_sizes = documents.groupBy("account_id").agg(count("*").alias("n_docs"))
    doc_freqs = postings.groupBy(_POSTING_KEY).agg(count("*").alias("df"))
    idf = with_idf(doc_freqs.join(corpus_sizes, "account_id"), col("n_docs")).drop(
        "n_docs"
    )
    return materialize(lookup_join(query_buckets, idf, _POSTING_KEY))


def _summarize_phrases(query_idf: DataFrame) -> DataFrame:
    """Return the rarest ``bucket`` and all ``idfs`` for each phrase (multi-bucket query).

    Phrases with a bucket that does not occur in their account are dropped.
    """
    idfs = map_from_entries(collect_list(struct("bucket", "idf")))
    return materialize(
        query_idf.filter("n_buckets > 1")
        .groupBy("search_id", "account_id", "n_buckets")
        .agg(F.min(struct("df", "bucket")).alias("rarest"), idfs.alias("idfs"))
        .filter("size(idfs) = n_buckets")
        .select("search_id", "account_id", "n_buckets", "rarest.bucket", "idfs")
    )


def _find_phrase_matches(
    phrases: DataFrame, postings: DataFrame, n_query_buckets: int
) -> DataFrame:
    """Find matches for multi-bucket queries, with the same schema as ``_find_matches``.

    Candidates are the documents containing a phrase's rarest bucket, so common words add none.
    Their number still grows with phrases times documents, so they are not shuffled: postings are
    partitioned by document, and each task generates and checks its candidates locally.
    """
    # An explicit partition count stops AQE from coalescing by size before candidates are generated.
    partitioned_postings = postings.dropna(subset="doc_id").repartition(
        get_shuffle_partitions(postings.sparkSession), "doc_id"
    )
    doc_postings = partitioned_postings.groupBy("doc_id").agg(
        collect_list(struct(*_POSTING_KEY, "tf")).alias("held")
    )
    return (
        lookup_join(
            doc_postings.select("*", inline("held")),
            phrases,
            _POSTING_KEY,
            at_most=n_query_buckets,
        )
        .select("search_id", "doc_id", "n_buckets", "idfs", inline("held"))
        .withColumn("weight", col("tf") * col("idfs")[col("bucket")])
        .filter("weight IS NOT NULL")
        .groupBy("search_id", "doc_id", "n_buckets")
        .agg(F.sum("weight").alias("score"), count("*").alias("n"))
        .filter("n = n_buckets")
        .select("search_id", "doc_id", "score")
    )


def _find_matches(
    query_idf: DataFrame, postings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return ``(search_id, doc_id, score)`` for documents containing all of a query's buckets."""
    n_query_buckets = query_idf.count()
    word_postings = lookup_join(
        postings,
        query_idf.filter("n_buckets = 1"),
        _POSTING_KEY,
        at_most=n_query_buckets,
    )
    word_matches = word_postings.select(
        "search_id", "doc_id", (col("tf") * col("idf")).alias("score")
    )
    # Phrase matching treats rows with the same doc_id as one document, even across accounts,
    # so postings are only prefiltered when doc_id is unique.
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        postings = postings.filter("in_phrase")
    return word_matches.union(
        _find_phrase_matches(_summarize_phrases(query_idf), postings, n_query_buckets)
    )


def search_corpus(
    documents: DataFrame,
    lookups: DataFrame,
    k: int,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return the top ``k`` documents containing every query word, per account and ``term``.

    Terms that hash to the same buckets are evaluated as a single query.
    """
    buckets = sort_array(array_distinct(text_buckets(col("term"), settings)))
    terms = lookups.select("account_id", "term").dropna().withColumn("buckets", buckets)
    queries = materialize(
        terms.filter(size("buckets") > 0)
        .groupBy("account_id", "buckets")
        .agg(collect_set("term").alias("spellings"))
        .withColumn("search_id", monotonically_increasing_id())
    )
    query_buckets = explode_tokens(
        queries.drop("spellings").withColumn("n_buckets", size("buckets"))
    )

    hashed_docs = hash_documents(
        repartition_small_input(documents).select("account_id", "doc_id", "text"),
        settings,
    )
    required_buckets = query_buckets.groupBy(_POSTING_KEY).agg(
        (F.max("n_buckets") > 1).alias("in_phrase")
    )
    postings = materialize(
        lookup_join(term_frequencies(hashed_docs), required_buckets, _POSTING_KEY)
    )

    matches = _find_matches(
        _compute_query_idf(query_buckets, postings, documents), postings, documents
    )
    top_matches = top_k(
        matches,
        k,
        ["search_id"],
        [weights.quantize_score(col("score")).desc(), "doc_id"],
    )
    return top_matches.join(queries, "search_id").select(
        "account_id",
        explode_outer("spellings").alias("term"),
        "rank",
        "doc_id",
        "score",
    )
