"""Per-batch snapshots of the latest-window model, computed without a rebuild for each batch."""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lag, sequence, when, zeroifnull

from termtide.functions import weights
from termtide.functions.terms import term_bucket
from termtide.operators.model import label_buckets, score
from termtide.operators.weighting import (
    document_frequencies,
    hash_documents,
    term_counts,
)
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import top_k, with_running_max
from termtide.scaling.partitions import repartition_small_input, select_keys
from termtide.scaling.scratch import materialize
from termtide.settings import LATEST_MODEL, ModelSettings


def _compute_window_lower_bounds(batch_stats: pa.Table, window_size: int) -> pa.Table:
    """Compute a lower bound (``floor``) on each window's ids from batch counts and id ranges.

    The bound never decreases, so a batch's documents cannot be in a window after its ``last_step``.
    """
    batch_stats, unbounded = batch_stats.sort_by("batch_id"), np.iinfo(np.int64).min
    min_ids, max_ids = (
        batch_stats[name].fill_null(unbounded).to_numpy() for name in ("low", "high")
    )
    doc_counts = batch_stats["added"].to_numpy()
    lower_bounds = []
    heap = []
    n_heap_docs = 0
    for min_id, count in zip(min_ids, np.minimum(doc_counts, window_size)):
        heapq.heappush(heap, (min_id, count))
        n_heap_docs += count
        while n_heap_docs - heap[0][1] >= window_size:
            n_heap_docs -= heapq.heappop(heap)[1]
        lower_bounds.append(heap[0][0] if n_heap_docs >= window_size else unbounded)
    lower_bounds = np.array(lower_bounds, np.int64)
    return pa.table(
        {
            "batch_id": batch_stats["batch_id"],
            "step": np.arange(len(batch_stats)),
            "n_docs": doc_counts.cumsum(),
            "floor": lower_bounds,
            "last_step": np.searchsorted(lower_bounds, max_ids, "right") - 1,
        }
    )


def _get_window_members(
    documents: DataFrame, window_size: int, extra_batches: DataFrame | None
) -> DataFrame:
    """Return ``(batch_id, step, n_docs, doc_id)`` for the documents in each batch's window.

    ``step`` is the zero-based batch index. Only a batch's ``window_size`` highest ids can enter any
    window. They are joined to the steps whose lower bound they meet, then ranked within each step.
    Only four values per batch are collected to the driver. Ids need not increase across batches.
    """
    keys = select_keys(documents, "batch_id", "doc_id")
    top_ids = materialize(
        top_k(keys, window_size, ["batch_id"], [desc("doc_id")]).drop("rank")
    )
    ids_and_counts = top_ids.unionByName(
        keys.groupBy("batch_id").count(), allowMissingColumns=True
    )
    if extra_batches is not None:
        ids_and_counts = ids_and_counts.unionByName(
            extra_batches.select("batch_id"), allowMissingColumns=True
        )
    batch_stats = ids_and_counts.groupBy("batch_id").agg(
        zeroifnull(F.sum("count")).alias("added"),
        F.min("doc_id").alias("low"),
        F.max("doc_id").alias("high"),
    )
    bounds = _compute_window_lower_bounds(batch_stats.toArrow(), window_size)
    bounds_df = documents.sparkSession.createDataFrame(bounds)
    candidates = (
        lookup_join(top_ids, bounds_df, ["batch_id"], at_most=len(bounds))
        .filter("last_step >= step")
        .select("doc_id", explode(sequence("step", "last_step")).alias("step"))
    )
    eligible = lookup_join(candidates, bounds_df, ["step"], at_most=len(bounds)).filter(
        "doc_id >= floor"
    )
    members = top_k(eligible, window_size, ["step"], [desc("doc_id")])
    return members.select("batch_id", "step", "n_docs", "doc_id")


def _count_window_terms(
    documents: DataFrame,
    settings: ModelSettings,
    extra_batches: DataFrame | None = None,
) -> DataFrame:
    """Compute ``term_counts`` for each batch's window, reading shared documents only once."""
    members = materialize(
        _get_window_members(documents, settings.window_size, extra_batches)
    )
    texts = repartition_small_input(documents).select("doc_id", "text")
    n_members = members.count()
    member_texts = lookup_join(
        texts, members, ["doc_id"], "left_semi", at_most=n_members
    )
    return lookup_join(
        term_counts(member_texts, settings), members, ["doc_id"], at_most=n_members
    )


def _build_history(
    documents: DataFrame, window_terms: DataFrame, settings: ModelSettings
) -> DataFrame:
    batch_doc_freqs = document_frequencies(
        hash_documents(repartition_small_input(documents), settings), "batch_id"
    )
    window_counts = window_terms.groupBy("batch_id", "step", "n_docs", "bucket").agg(
        F.sum("tf").alias("window_tf")
    )
    # A bucket has at most two rows per batch here, regardless of how many documents contain it.
    cumulative_window = Window.partitionBy("bucket").orderBy("batch_id")
    return (
        window_counts.unionByName(batch_doc_freqs, allowMissingColumns=True)
        .withColumn("df", F.sum("df").over(cumulative_window))
        .filter(col("window_tf").isNotNull())
        .select("batch_id", "step", "bucket", score().alias("score"), "n_docs")
    )


def model_history(
    documents: DataFrame,
    settings: ModelSettings = LATEST_MODEL,
    extra_batches: DataFrame | None = None,
) -> DataFrame:
    """Return ``(batch_id, bucket, score, n_docs)`` for the corpus batches and ``extra_batches``."""
    window_terms = _count_window_terms(documents, settings, extra_batches)
    return _build_history(documents, window_terms, settings).drop("step")


def rising_terms(
    documents: DataFrame, k: int, settings: ModelSettings = LATEST_MODEL
) -> DataFrame:
    """Rank and label the top ``k`` buckets by score increase for each batch after the first."""
    window_terms = _count_window_terms(documents, settings)
    bucket_window = Window.partitionBy("bucket").orderBy("batch_id")
    in_previous_window = lag("step").over(bucket_window) == col("step") - 1
    previous_score = when(
        in_previous_window, lag("score").over(bucket_window)
    ).otherwise(0.0)
    score_gains = (
        _build_history(documents, window_terms, settings)
        .select(
            "batch_id",
            "step",
            "bucket",
            "score",
            previous_score.alias("previous_score"),
        )
        .withColumn(
            "gain", weights.quantize_score(col("score") - col("previous_score"))
        )
        .filter("step > 0 AND gain > 0")
    )
    top_buckets = top_k(score_gains, k, ["batch_id"], [desc("gain"), "bucket"])
    labeled = label_buckets(top_buckets, window_terms, "batch_id")
    return labeled.select(
        "batch_id", "rank", "bucket", "term", "score", "previous_score"
    )


def with_current_batch(lookups: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the highest ``batch_id`` among the runs finished as of each lookup's ``asked_at``.

    This as-of join unions runs and lookups, then takes a running maximum in timestamp order.
    Lookups with a null timestamp sort before every run. Runs have a null ``lookup_id``, so they
    sort before lookups with the same timestamp.
    """
    finished_runs = runs.filter(col("finished_at").isNotNull()).select(
        col("finished_at").alias("asked_at"), col("batch_id").alias("run")
    )
    events = materialize(lookups.unionByName(finished_runs, allowMissingColumns=True))
    events_with_batch = with_running_max(
        events, "batch_id", "run", ["asked_at", "lookup_id", "run"]
    )
    return events_with_batch.filter(col("run").isNull()).drop("run")


def score_terms_as_of(
    documents: DataFrame,
    runs: DataFrame,
    lookups: DataFrame,
    settings: ModelSettings = LATEST_MODEL,
) -> DataFrame:
    """Score each lookup against the model as of its ``asked_at``; null if no model existed yet."""
    bucket = term_bucket(col("term"), settings.num_features).alias("bucket")
    lookups_with_batch = with_current_batch(
        lookups.select("lookup_id", "asked_at", bucket).distinct(), runs
    )
    scores = model_history(documents, settings, runs).drop("n_docs")
    score_expr = when(col("batch_id").isNotNull(), zeroifnull("score")).alias("score")
    scored_lookups = lookup_join(
        lookups_with_batch, scores, ["batch_id", "bucket"], "left"
    )
    return scored_lookups.select("lookup_id", "batch_id", score_expr)
