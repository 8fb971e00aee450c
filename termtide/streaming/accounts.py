"""Incremental updates of per-account models from corpus documents that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from termtide.functions.positions import position
from termtide.jobs.account_state import AccountState
from termtide.settings import LATEST_MODEL, REFRESH_INTERVAL, ModelSettings
from termtide.sources.notes import Metadata
from termtide.streaming.triggers import start_foreach_batch, require_same_stream


def maintain_account_models(
    documents: DataFrame,
    accounts: DataFrame,
    path: str,
    *,
    interval: str | None = REFRESH_INTERVAL,
    settings: ModelSettings = LATEST_MODEL,
) -> StreamingQuery:
    """Upsert the saved models of the accounts that received documents in each micro-batch.

    Document text is read only once, and each micro-batch writes rows only for its own accounts.
    """
    state = AccountState(accounts.sparkSession, path, settings)

    def process_batch(batch_df: DataFrame, metadata: Metadata) -> None:
        require_same_stream(state.table.ledger, metadata)
        state.publish(
            state.add(batch_df, accounts, metadata), metadata, just_added=True
        )

    input_df = documents.select(
        "account_id", position(col("doc_id")).alias("position"), "text"
    )
    return start_foreach_batch(
        input_df, process_batch, f"{path}/checkpoints/account_scores", interval
    )
