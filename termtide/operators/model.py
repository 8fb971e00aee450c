"""Relevance model for a single corpus.

A bucket's score is the sum of its TF-IDF weights over the window. The IDF is the same in every
document, so the window's tokens are counted first and multiplied by it once. Only integers are
summed, so the scores do not depend on partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from termtide.functions import weights
from termtide.functions.terms import constant_hash
from termtide.operators.weighting import (
    DOC_COUNT_BUCKET,
    hash_documents,
    explode_distinct_buckets,
    explode_tokens,
)
from termtide.operators.windows import select_corpus_window
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_MODEL, NUM_FEATURES, PROBE_TERMS, ModelSettings


def count_window_tokens(hashed_window: DataFrame, *group_by: str) -> DataFrame:
    """Count the window's tokens per bucket as ``window_tf``."""
    window_tf = count("*").alias("window_tf")
    return explode_tokens(hashed_window).groupBy("bucket", *group_by).agg(window_tf)


def score(tf_col: str = "window_tf") -> Column:
    """Compute the TF-IDF score from the window count in ``tf_col``, ``df`` and ``n_docs``."""
    return col(tf_col) * weights.idf(col("n_docs"), col("df"))


def relevance_model(
    documents: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL,
    order_by: str = "doc_id",
    hasher: Callable[[DataFrame, ModelSettings], DataFrame] = hash_documents,
    prune_by: str | None = None,
) -> DataFrame:
    """Return ``(bucket, score, n_docs)`` for every bucket in the window, including zero scores.

    Pass ``hash_bodies`` as ``hasher`` to start from uncleaned bodies. The corpus is hashed once,
    and only the window's buckets are counted, so a task shuffles at most one row per bucket.
    """
    hashed_window = hasher(
        select_corpus_window(documents, settings, order_by, prune_by), settings
    )
    buckets_with_sentinel = concat("buckets", lit([DOC_COUNT_BUCKET]))
    window_counts = count_window_tokens(
        hashed_window.withColumn("buckets", buckets_with_sentinel)
    )
    doc_buckets = explode_distinct_buckets(
        hasher(repartition_small_input(documents), settings), count_documents=True
    )
    return (
        lookup_join(
            doc_buckets, window_counts, ["bucket"], at_most=settings.num_features + 1
        )
        .groupBy(window_counts.columns)
        .agg(count("*").alias("df"))
        # An unpartitioned window is safe here: the model has at most one row per bucket.
        .withColumn("n_docs", F.max("df").over(Window.partitionBy()))
        .filter(col("bucket") != DOC_COUNT_BUCKET)
        .select("bucket", score().alias("score"), "n_docs")
    )


def model_metric_columns(num_features: int = NUM_FEATURES) -> list[Column]:
    """Return aggregate expressions for a model's entry counts, density and probe term scores."""
    score_expr = col("score")
    probe_scores = [
        zeroifnull(
            F.max(when(col("bucket") == constant_hash(term) % num_features, score_expr))
        ).alias(name)
        for name, term in PROBE_TERMS.items()
    ]
    return [
        count("bucket").alias("n_entries"),
        count_if(score_expr > 0).alias("n_nonzero"),
        weights.density_pct(count("bucket"), num_features).alias("density_pct"),
        *probe_scores,
    ]


def label_buckets(
    buckets: DataFrame, window_terms: DataFrame, group_col: str
) -> DataFrame:
    """Label each group's ``buckets`` with their most frequent ``term`` in ``window_terms``.

    ``window_terms`` holds the ``term_counts`` of each group's window.
    """
    counts = window_terms.select(group_col, "doc_id", "bucket", "term", "tf")
    return (
        lookup_join(counts, buckets, [group_col, "bucket"])
        .groupBy(*buckets.columns, "term")
        .agg(F.sum("tf").alias("tf"))
        .groupBy(*buckets.columns)
        .agg(min_by("term", struct(-col("tf"), "term")).alias("term"))
    )
