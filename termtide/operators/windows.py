"""Selection of a model's input window: the first or latest N documents of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import with_row_number
from termtide.scaling.partitions import repartition_small_input, select_keys
from termtide.settings import DEFAULT_MODEL, WINDOW_SIZE, ModelSettings

# Windows up to this size merge each partition's top N keys; larger ones row-number all keys.
_SMALL_WINDOW_THRESHOLD = 2_000


def in_window(side: str, size: Column | int) -> Column:
    """Check whether a ``with_row_number`` row is in the first or latest ``size`` of its group."""
    line_no = col("line_no")
    return line_no <= size if side == "first" else line_no > col("group_size") - size


def select_corpus_window(
    documents: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL,
    order_by: str = "doc_id",
    prune_by: str | None = None,
) -> DataFrame:
    """Select the window of a single corpus, ranked by the unique column ``order_by``.

    The window boundary is computed from that column alone and pushed down as a filter, so no text
    is sorted and row groups outside the window are skipped. Pushdown does not work on a computed
    column; in that case, set ``prune_by`` to a stored column that is non-decreasing in that order.
    """
    columns = [order_by, prune_by] if prune_by else [order_by]
    keys = select_keys(documents, *columns)
    ascending = settings.window_side == "first"
    if settings.window_size <= _SMALL_WINDOW_THRESHOLD:
        window_keys = keys.orderBy(order_by, ascending=ascending).limit(
            settings.window_size
        )
    else:
        ranked = with_row_number(keys, [order_by])
        window_keys = ranked.filter(
            in_window(settings.window_side, settings.window_size)
        )
    bounds = window_keys.agg(
        *[(F.max if ascending else F.min)(name).alias(name) for name in columns]
    )
    for name, bound in zip(columns, bounds.first() if prune_by else [bounds.scalar()]):
        documents = documents.filter(
            col(name) <= bound if ascending else col(name) >= bound
        )
    return documents


def with_window_size(
    df: DataFrame, accounts: DataFrame, default_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add each account's ``window_size``, using ``default_size`` if missing or not positive."""
    window_sizes = accounts.filter(col("window_size") >= 1).select(
        "account_id", "window_size"
    )
    joined = lookup_join(
        df, window_sizes, ["account_id"], "left", at_most=accounts.count()
    )
    return joined.fillna({"window_size": default_size})


def rank_within_accounts(
    documents: DataFrame,
    accounts: DataFrame,
    default_size: int = WINDOW_SIZE,
    order_by: str = "doc_id",
) -> DataFrame:
    """Return each document's key with its row number within its account.

    Adds ``line_no``, the account's ``n_docs`` and ``window_size``, and the flags ``in_first`` and
    ``in_latest``.
    """
    ranked = with_row_number(
        documents.select("account_id", order_by), [order_by], ["account_id"]
    )
    size = col("window_size")
    return (
        with_window_size(ranked, accounts, default_size)
        .withColumns(
            {
                "in_first": in_window("first", size),
                "in_latest": in_window("latest", size),
            }
        )
        .withColumnRenamed("group_size", "n_docs")
    )


def with_account_windows(
    documents: DataFrame,
    accounts: DataFrame,
    default_size: int = WINDOW_SIZE,
    order_by: str = "doc_id",
) -> DataFrame:
    """Add the columns of ``rank_within_accounts``, except ``line_no``, to the full documents.

    Only keys are ranked. Each account's window bounds are joined back to avoid shuffling the text.
    """
    key = col(order_by)
    bounds = (
        rank_within_accounts(documents, accounts, default_size, order_by)
        .groupBy("account_id", "n_docs", "window_size")
        .agg(
            F.max(when(col("in_first"), key)).alias("first_end"),
            F.min(when(col("in_latest"), key)).alias("latest_start"),
        )
    )
    flags = {
        "in_first": key <= col("first_end"),
        "in_latest": key >= col("latest_start"),
    }
    joined = lookup_join(repartition_small_input(documents), bounds, ["account_id"])
    return joined.withColumns(flags).drop("first_end", "latest_start")
