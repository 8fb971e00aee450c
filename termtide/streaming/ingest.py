"""Decode, clean and ingest a stream of mail messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from termtide.operators import mail
from termtide.scaling.scratch import materialize
from termtide.settings import (
    DEFAULT_RULES,
    MAIL_FOLDER,
    REFRESH_INTERVAL,
    CleaningRules,
)
from termtide.sources.appends import AppendTable
from termtide.sources.corpus import Corpus
from termtide.sources.notes import Metadata
from termtide.streaming.triggers import start_foreach_batch, require_same_stream

_FETCH_KEY = ["msg_id", "batch_id"]
_FETCH_COLUMNS = [*_FETCH_KEY, "account_id", "received_at"]
_QUARANTINE_SCHEMA = (
    "msg_id bigint, batch_id bigint, account_id bigint, received_at timestamp, status string,"
    " content binary"
)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_SETTING)


def _quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)


def ingest_mail(
    messages: DataFrame,
    path: str,
    *,
    interval: str | None = REFRESH_INTERVAL,
    folder: str = MAIL_FOLDER,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Write each fetch from ``folder`` exactly once to the corpus or quarantine at ``path``.

    Rejected fetches keep their status and raw content. Duplicates can arrive at any time, so the
    deduplication state retains every (msg_id, batch_id) key, on executor disk rather than heap.
    """

    def write_batch(batch_df: DataFrame, batch_metadata: Metadata) -> None:
        corpus = Corpus(batch_df.sparkSession, path)
        quarantine = _quarantine_table(batch_df.sparkSession, path)
        require_same_stream(quarantine.ledger, batch_metadata)
        fetches_df = materialize(batch_df)
        if quarantine.ledger.last() != batch_metadata:
            quarantine.append(fetches_df.filter("status != 'ok'"), batch_metadata)
        if corpus.state().get("ingested") != batch_metadata:
            corpus.append_mail(
                fetches_df.filter("status = 'ok'"),
                batch_metadata["stream"],
                ingested=batch_metadata,
            )

    # Deduplication shuffles by key, so reduce duplicates beforehand to limit skew from hot keys.
    decoded_df = mail.with_body(
        mail.filter_by_folder(messages, folder), thinned_by=_FETCH_KEY
    )
    classified_df = mail.with_destination(mail.with_clean_text(decoded_df, rules))
    fetches_df = classified_df.select(
        *_FETCH_COLUMNS, "status", "text", "fully_filtered", "content"
    )
    with _use_rocksdb_state_store(messages.sparkSession):
        deduplicated_df = fetches_df.dropDuplicates(_FETCH_KEY)
        return start_foreach_batch(
            deduplicated_df, write_batch, f"{path}/checkpoints/ingest", interval
        )


def read_fetches(
    spark: SparkSession, path: str, destination: str | None = None
) -> DataFrame:
    """Read the fetches at ``path``, optionally filtered to ``accepted`` or ``quarantine``."""
    accepted_df = Corpus(spark, path).read().filter("msg_id IS NOT NULL")
    combined_df = accepted_df.select(
        *_FETCH_COLUMNS, lit("ok").alias("status"), "text"
    ).unionByName(_quarantine_table(spark, path).read(), allowMissingColumns=True)
    fetches_df = mail.with_destination(combined_df)
    return (
        fetches_df
        if destination is None
        else fetches_df.filter(col("destination") == destination)
    )
