"""Incrementally update per-mailbox models, processing only new documents.

Each mailbox's state (document frequencies and hashed window) is stored alongside the models. It is
a table because keyed streaming state would send all rows of a large mailbox through a single task.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termtide.operators.model import score, count_window_tokens
from termtide.operators.weighting import (
    DOC_COUNT_BUCKET,
    hash_documents,
    explode_distinct_buckets,
)
from termtide.operators.windows import with_account_windows, with_window_size
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import materialize
from termtide.settings import ModelSettings
from termtide.sources.models import account_model_table, require_matching_settings
from termtide.sources.notes import Metadata
from termtide.sources.upserts import KeyedTable, Keys

# Each row holds either a bucket's document frequency or a document in the window.
_STATE_SCHEMA = (
    "account_id bigint, bucket int, df bigint,"
    " position string, buckets array<int>, window_size int, overflowed boolean"
)
_DOCUMENT_COLUMNS = ("account_id", "position", "buckets")


def _select_frequencies(state: DataFrame) -> DataFrame:
    return state.filter("bucket IS NOT NULL").select("account_id", "bucket", "df")


def _select_windows(state: DataFrame) -> DataFrame:
    return state.filter("bucket IS NULL").drop("bucket", "df")


class AccountState:
    """State and model tables for all mailboxes, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, settings: ModelSettings) -> None:
        # Null for window documents, true for the document count, false for document frequencies.
        row_type = col("bucket") == DOC_COUNT_BUCKET
        self.table = KeyedTable(
            spark, f"{path}/account_state", _STATE_SCHEMA, "account_id", [row_type]
        )
        self.models = account_model_table(spark, path)
        self.settings = settings
        for table in (self.table, self.models):
            require_matching_settings(table.ledger.last(), settings)

    def _hashed(self, documents: DataFrame) -> DataFrame:
        texts = repartition_small_input(
            documents.select("account_id", "position", "text")
        )
        return hash_documents(texts, self.settings)

    def _refilled(
        self, windows: DataFrame, accounts: DataFrame, prior_docs: DataFrame
    ) -> DataFrame:
        """Backfill ``windows`` with all prior documents of accounts whose window size increased."""
        overflowed = windows.filter("overflowed").withColumnRenamed(
            "window_size", "before"
        )
        with_sizes = with_window_size(overflowed, accounts, self.settings.window_size)
        resized = Keys.of(with_sizes.filter("window_size > before"), "account_id")
        if not resized.count:
            return windows
        unaffected = lookup_join(
            windows, resized.rows, ["account_id"], "left_anti", at_most=resized.count
        )
        return unaffected.select(*_DOCUMENT_COLUMNS).union(
            self._hashed(resized.choose(prior_docs))
        )

    def add(
        self,
        documents: DataFrame,
        accounts: DataFrame,
        metadata: Metadata,
        prior_docs: DataFrame | None = None,
    ) -> Keys:
        """Merge documents into the state and return their account keys. Idempotent per ``metadata``.

        ``prior_docs`` holds the previously processed documents. It is read only to backfill a
        window whose size increased; if omitted, that window fills up with new documents.
        """
        hashed = materialize(self._hashed(documents))
        settings = self.settings
        changed_keys = Keys.of(hashed, "account_id")

        def merge(state: DataFrame) -> DataFrame:
            doc_buckets = explode_distinct_buckets(
                hashed.drop("position"), count_documents=True
            )
            increments = doc_buckets.withColumn("df", lit(1))
            counts = increments.union(_select_frequencies(state)).groupBy(
                "account_id", "bucket"
            )
            # Materialize because window assignment takes several passes that would each scan the state.
            windows = materialize(_select_windows(state))
            if prior_docs is not None:
                windows = self._refilled(windows, accounts, prior_docs)
            candidates = hashed.union(windows.select(*_DOCUMENT_COLUMNS))
            windowed = with_account_windows(
                candidates, accounts, settings.window_size, "position"
            )
            return (
                windowed.filter(f"in_{settings.window_side}")
                .withColumn("overflowed", col("n_docs") > col("window_size"))
                .unionByName(
                    counts.agg(F.sum("df").alias("df")), allowMissingColumns=True
                )
            )

        self.table.update(
            changed_keys, merge, {**metadata, "settings": asdict(settings)}
        )
        return changed_keys

    def publish(
        self, changed_keys: Keys, metadata: Metadata, just_added: bool = False
    ) -> None:
        """Recompute and upsert the given accounts' models from state. Idempotent per ``metadata``.

        Set ``just_added`` when ``changed_keys`` comes from the most recent ``add`` to skip reading
        older state.
        """
        state = (
            self.table.read_updated(changed_keys)
            if just_added
            else self.table.read(changed_keys)
        )
        doc_counts = state.filter(f"bucket = {DOC_COUNT_BUCKET}").selectExpr(
            "account_id", "df AS n_docs"
        )
        windows = lookup_join(
            _select_windows(state),
            doc_counts,
            ["account_id"],
            at_most=changed_keys.count,
        )
        counts = count_window_tokens(windows, "account_id", "n_docs", "window_size")
        joined = counts.join(
            _select_frequencies(state).hint("merge"), ["account_id", "bucket"]
        )
        scored = joined.withColumn("score", score()).drop("window_tf", "df")
        metadata = {**metadata, "settings": asdict(self.settings)}
        # Materialize to avoid running the join twice: the table samples new rows before writing.
        self.models.update(changed_keys, lambda _: materialize(scored), metadata)
