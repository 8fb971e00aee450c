"""Score terms and texts against a relevance model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode_outer,
    try_divide,
    zeroifnull,
)

from termtide.functions.terms import term_bucket
from termtide.scaling.joins import lookup_join


def _join_model(rows: DataFrame, model: DataFrame, num_features: int) -> DataFrame:
    """Left-join the model's ``score`` on ``bucket``, and on ``account_id`` if the model has it."""
    if "account_id" in model.columns:
        join_keys = ["account_id", "bucket"]
        return lookup_join(rows, model.select(*join_keys, "score"), join_keys, "left")
    scores = model.select("bucket", "score")
    return lookup_join(rows, scores, ["bucket"], "left", at_most=num_features)


def score_terms(terms: DataFrame, model: DataFrame, num_features: int) -> DataFrame:
    """Add ``bucket``, ``in_model`` and ``score`` to each ``term``; unmatched terms score 0.0.

    Terms are hashed without normalization, so ``Spark`` does not match ``spark``.
    """
    hashed_terms = terms.withColumn("bucket", term_bucket(col("term"), num_features))
    return _join_model(hashed_terms, model, num_features).withColumns(
        {"in_model": col("score").isNotNull(), "score": zeroifnull("score")}
    )


def score_texts(
    hashed_texts: DataFrame,
    model: DataFrame,
    num_features: int,
    key_cols: Sequence[str],
) -> DataFrame:
    """Compute ``n_tokens``, ``n_hits`` in the model, ``total_score`` and ``mean_score`` per text.

    Rows with the same ``key_cols`` must be duplicates of one text, which is counted once. Tokens
    are aggregated map-side, so one row per text is shuffled. Texts with no tokens get zeros.
    """
    occurrences = hashed_texts.select(
        *key_cols, posexplode_outer("buckets").alias("place", "bucket")
    )
    n_copies = count_if(zeroifnull("place") == 0)
    return (
        _join_model(occurrences, model, num_features)
        .groupBy(*key_cols)
        .agg(
            (count("bucket") / n_copies).cast("long").alias("n_tokens"),
            (count("score") / n_copies).cast("long").alias("n_hits"),
            zeroifnull(F.sum("score") / n_copies).alias("total_score"),
        )
        .withColumn("mean_score", zeroifnull(try_divide("total_score", "n_tokens")))
    )
