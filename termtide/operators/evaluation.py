"""Metrics for evaluating models and tuning score thresholds and window settings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from termtide.functions import weights
from termtide.operators.counting import explode_partial_counts
from termtide.operators.model import score
from termtide.operators.weighting import (
    hash_documents,
    explode_distinct_buckets,
    row_count_subquery,
    explode_tokens,
)
from termtide.operators.windows import select_corpus_window, in_window
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import with_row_number, with_running_sum
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import materialize
from termtide.settings import DEFAULT_MODEL, WINDOW_SIDES, ModelSettings

# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_ranking_auc(
    labeled_scores: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` of ``score`` against the boolean ``relevant``; ties count as half.

    Avoids a pairwise join by weighting each distinct score by the irrelevant rows scored below it.
    """
    score_counts = materialize(
        labeled_scores.groupBy(*group_by, "score").agg(
            count_if("relevant").alias("n_true"),
            count_if(~col("relevant")).alias("n_false"),
        )
    )
    concordant_pairs = col("n_true") * (col("false_so_far") - col("n_false") / 2)
    n_pairs = F.sum("n_true").cast("double") * F.sum("n_false")
    return (
        with_running_sum(score_counts, "false_so_far", "n_false", ["score"], group_by)
        .groupBy(*group_by)
        .agg(
            zeroifnull(F.sum("n_true")).alias("n_relevant"),
            zeroifnull(F.sum("n_false")).alias("n_other"),
            try_divide(F.sum(concordant_pairs), n_pairs).alias("auc"),
        )
    )


def _build_first_and_latest_models(
    documents: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute each bucket's ``first`` and ``latest`` scores in one pass over the corpus."""
    first, latest = (
        select_corpus_window(documents, replace(settings, window_side=s)).withColumn(
            "side", lit(s)
        )
        for s in WINDOW_SIDES
    )
    window_counts = (
        explode_tokens(hash_documents(first.union(latest), settings))
        .groupBy("bucket")
        .agg(*[count_if(col("side") == side).alias(side) for side in WINDOW_SIDES])
    )
    doc_buckets = explode_distinct_buckets(
        hash_documents(repartition_small_input(documents), settings)
    )
    return (
        lookup_join(
            doc_buckets, window_counts, ["bucket"], at_most=settings.num_features
        )
        .groupBy("bucket", *WINDOW_SIDES)
        .agg(count("*").alias("df"))
        .withColumn("n_docs", row_count_subquery(documents))
        .select("bucket", *[score(side).alias(side) for side in WINDOW_SIDES])
    )


def compare_window_sides(
    documents: DataFrame, labels: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Compute the ranking AUC of the first-window and latest-window models on labeled documents.

    Documents are scored within their partitions, so only two scores per document are shuffled for
    the join with the labels.
    """
    valid_labels = labels.filter(col("relevant").isNotNull()).select(
        "doc_id", "relevant"
    )
    occurrences = hash_documents(repartition_small_input(documents), settings).select(
        "doc_id", explode_outer("buckets").alias("bucket")
    )
    models = _build_first_and_latest_models(documents, settings)
    labeled_scores = (
        lookup_join(
            occurrences, models, ["bucket"], "left", at_most=settings.num_features
        )
        .groupBy("doc_id")
        .agg(
            *[
                weights.quantize_score(avg(zeroifnull(side))).alias(side)
                for side in WINDOW_SIDES
            ]
        )
        .join(valid_labels, "doc_id")
        .unpivot("relevant", list(WINDOW_SIDES), "window_side", "score")
    )
    # An unlabeled placeholder row per side keeps both sides in the result when there are no labels.
    sides = documents.sparkSession.tvf.explode(lit(list(WINDOW_SIDES))).toDF(
        "window_side"
    )
    return compute_ranking_auc(
        labeled_scores.unionByName(sides, allowMissingColumns=True), ["window_side"]
    )


def compute_score_quantiles(scored: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the ``mean_score`` ``threshold`` per account and percentile, with ``n_docs``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("mean_score", probabilities, _QUANTILE_ACCURACY)
    threshold_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        scored.groupBy("account_id")
        .agg(count("*").alias("n_docs"), estimates.alias("estimates"))
        .select(
            "account_id", "n_docs", explode(threshold_map).alias("pct", "threshold")
        )
        .select("account_id", "pct", "n_docs", "threshold")
    )


def _window_bitmask(documents: DataFrame, windows: Sequence[tuple[str, int]]) -> Column:
    """Build a bitmask where bit ``n`` is set if the document is in the ``n``-th window.

    Every window is a ``doc_id`` range, so its boundary is enough to test membership.
    """
    doc_id = col("doc_id")
    boundary_exprs = [
        (F.max if side == "first" else F.min)(when(in_window(side, size), doc_id))
        for side, size in windows
    ]
    boundaries = (
        with_row_number(documents.select("doc_id"), ["doc_id"])
        .agg(*boundary_exprs)
        .first()
    )
    return sum(
        (doc_id <= boundary if side == "first" else doc_id >= boundary).cast("long")
        * (1 << bit)
        for bit, ((side, _), boundary) in enumerate(zip(windows, boundaries))
    )


def compare_window_sizes(
    documents: DataFrame, sizes: Sequence[int], settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Compute model size and cosine similarity to the full-corpus model per window side and size.

    Tokens for all windows are counted in one pass over the texts.
    """
    windows = [(side, size) for side in WINDOW_SIDES for size in sizes]
    flagged = repartition_small_input(documents).withColumn(
        "flags", _window_bitmask(documents, windows)
    )
    window_aggs = [
        struct(
            lit(side).alias("window_side"),
            lit(size).alias("window_size"),
            F.sum(when(bit_get("flags", lit(bit)) == 1, col("tf"))).alias("window_tf"),
        )
        for bit, (side, size) in enumerate(windows)
    ]
    n_entries = count("window_tf")
    return (
        explode_partial_counts(hash_documents(flagged, settings), "buckets", "bucket")
        .groupBy("bucket", "flags")
        .agg(F.sum("df").alias("df"), F.sum("tf").alias("tf"))
        # A null-bucket placeholder row keeps every window in the result when there are no tokens.
        .unionByName(
            documents.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
        )
        .groupBy("bucket")
        .agg(
            F.sum("df").alias("df"),
            F.sum("tf").alias("whole"),
            array(window_aggs).alias("windows"),
        )
        .select("df", "whole", inline("windows"))
        .withColumn("n_docs", row_count_subquery(documents))
        .groupBy(
            "window_side",
            "window_size",
            least("n_docs", "window_size").alias("n_window"),
        )
        .agg(
            n_entries.alias("n_entries"),
            weights.density_pct(n_entries, settings.num_features).alias("density_pct"),
            zeroifnull(F.sum(score())).alias("total_score"),
            weights.cosine(score(), score("whole")).alias("cosine"),
        )
    )
