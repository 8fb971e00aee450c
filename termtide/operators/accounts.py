"""Per-account relevance models, each built from the account's own corpus and window size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    zeroifnull,
)

from termtide.functions import weights
from termtide.operators.counting import explode_partial_counts
from termtide.operators.model import model_metric_columns, label_buckets, score
from termtide.operators.weighting import hash_documents, term_counts
from termtide.operators.windows import with_account_windows, with_window_size
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import top_k
from termtide.settings import DEFAULT_MODEL, MAIL_FOLDER, WINDOW_SIDES, ModelSettings


def filter_by_account_folder(
    messages: DataFrame, accounts: DataFrame, default_folder: str = MAIL_FOLDER
) -> DataFrame:
    """Filter messages to each account's configured folder, or ``default_folder`` if unset."""
    folders = accounts.select("account_id", col("folder").alias("own_folder"))
    return (
        lookup_join(messages, folders, ["account_id"], "left", at_most=accounts.count())
        .filter(col("folder") == coalesce("own_folder", lit(default_folder)))
        .drop("own_folder")
    )


def _compute_window_scores(
    windowed_docs: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute ``first`` and ``latest`` scores per account and bucket; null outside that window."""
    window_tfs = [
        F.sum(when(col(f"in_{side}"), col("tf"))).alias(side) for side in WINDOW_SIDES
    ]
    in_any_window = col("in_first") | col("in_latest")
    return (
        explode_partial_counts(
            hash_documents(windowed_docs, settings), "buckets", "bucket", in_any_window
        )
        .groupBy("account_id", "bucket", "n_docs", "window_size")
        .agg(F.sum("df").alias("df"), *window_tfs)
        .withColumns({side: score(side) for side in WINDOW_SIDES})
    )


def _build_models(windowed_docs: DataFrame, settings: ModelSettings) -> DataFrame:
    window_score = col(settings.window_side)
    return (
        _compute_window_scores(windowed_docs, settings)
        .filter(window_score.isNotNull())
        .select(
            "account_id", "bucket", window_score.alias("score"), "n_docs", "window_size"
        )
    )


def account_models(
    documents: DataFrame,
    accounts: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL,
    order_by: str = "doc_id",
) -> DataFrame:
    """Return ``(account_id, bucket, score, n_docs, window_size)`` for each window's buckets.

    Accounts without a configured window size fall back to ``settings.window_size``.
    """
    return _build_models(
        with_account_windows(documents, accounts, settings.window_size, order_by),
        settings,
    )


def account_model_stats(
    documents: DataFrame, accounts: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Compute corpus size, model size and probe scores per account; zeros for empty accounts."""
    corpus_sizes = with_window_size(
        documents.groupBy("account_id").agg(count("*").alias("n_docs")),
        accounts,
        settings.window_size,
    ).withColumn("n_window", least("n_docs", "window_size"))
    return (
        account_models(documents, accounts, settings)
        .unionByName(corpus_sizes, allowMissingColumns=True)
        .unionByName(accounts.select("account_id"), allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            zeroifnull(F.max("n_docs")).alias("n_docs"),
            zeroifnull(F.max("n_window")).alias("n_window"),
            *model_metric_columns(settings.num_features),
        )
    )


def top_model_terms(
    documents: DataFrame,
    accounts: DataFrame,
    k: int,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return each account's top ``k`` buckets with a positive score, with rank and term label."""
    windowed_docs = with_account_windows(documents, accounts, settings.window_size)
    scored = (
        _build_models(windowed_docs, settings)
        .filter("score > 0")
        .select("account_id", "bucket", "score")
    )
    top_buckets = top_k(
        scored,
        k,
        ["account_id"],
        [weights.quantize_score(col("score")).desc(), "bucket"],
    )
    docs_in_window = windowed_docs.filter(f"in_{settings.window_side}")
    labeled = label_buckets(
        top_buckets, term_counts(docs_in_window, settings), "account_id"
    )
    return labeled.select("account_id", "rank", "bucket", "term", "score")


def model_drift(
    documents: DataFrame, accounts: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Compare each account's first and latest models by bucket overlap and cosine similarity."""
    first, latest = col("first"), col("latest")
    return (
        _compute_window_scores(
            with_account_windows(documents, accounts, settings.window_size), settings
        )
        .unionByName(documents.select("account_id"), allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            count_if(first.isNotNull() & latest.isNotNull()).alias("n_shared"),
            count_if(first.isNotNull() & latest.isNull()).alias("n_first_only"),
            count_if(first.isNull() & latest.isNotNull()).alias("n_latest_only"),
            weights.cosine(first, latest).alias("cosine"),
        )
    )
