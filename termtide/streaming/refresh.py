"""Keep a corpus's model up to date as mail arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termtide.jobs.rebuild import model_is_current, rebuild_model
from termtide.operators.mail import (
    clean_messages,
    deduplicate_messages,
    filter_by_folder,
)
from termtide.scaling.joins import lookup_join
from termtide.scaling.scratch import materialize
from termtide.settings import (
    DEFAULT_RULES,
    LATEST_MODEL,
    MAIL_FOLDER,
    REFRESH_INTERVAL,
    CleaningRules,
    ModelSettings,
)
from termtide.sources.corpus import Corpus
from termtide.sources.notes import Metadata
from termtide.sources.upserts import KeyedTable, Keys
from termtide.streaming.triggers import start_foreach_batch

_APPENDS_PER_BUNDLE = 20


def find_stored_ids(corpus: Corpus, lookup_ids: Keys) -> DataFrame:
    """Return the message ids in ``lookup_ids`` that already exist in the corpus.

    New ids are periodically compacted into an index table sorted by id, so lookups can prune
    files and pages. Only the few appends since the last compaction are scanned.
    """
    id_index = KeyedTable(
        corpus.spark, f"{corpus.path}/sorted_ids", "msg_id bigint", "msg_id"
    )
    n_compacted = id_index.ledger.last().get("n_appends", 0)
    n_appends = corpus.n_appends()
    if n_appends - n_compacted < _APPENDS_PER_BUNDLE:
        return id_index.read(lookup_ids).union(
            lookup_ids.choose(corpus.message_ids(n_compacted))
        )
    recent_ids = Keys.of(corpus.message_ids(n_compacted), "msg_id")
    id_index.update(recent_ids, lambda _: recent_ids.rows, {"n_appends": n_appends})
    return id_index.read(lookup_ids)


def _find_missing_messages(incoming_df: DataFrame, corpus: Corpus) -> DataFrame | None:
    """Return the incoming messages not yet in the corpus, or None if all ids already exist."""
    incoming_ids = Keys.of(incoming_df, "msg_id")
    existing_ids = Keys.of(find_stored_ids(corpus, incoming_ids), "msg_id")
    if existing_ids.count == incoming_ids.count:
        return None
    return lookup_join(
        incoming_df,
        existing_ids.rows,
        ["msg_id"],
        "left_anti",
        at_most=existing_ids.count,
    )


def refresh_model(
    messages: DataFrame,
    corpus_path: str,
    model_path: str,
    *,
    interval: str | None = REFRESH_INTERVAL,
    folder: str = MAIL_FOLDER,
    settings: ModelSettings = LATEST_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append new messages from ``folder`` and rebuild the model whenever the corpus grows.

    Messages are deduplicated against the corpus itself, so neither a refetched message nor a
    replayed micro-batch creates duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_metadata: Metadata) -> None:
        corpus = Corpus(batch_df.sparkSession, corpus_path)
        incoming_df = materialize(deduplicate_messages(clean_messages(batch_df, rules)))
        new_messages_df = _find_missing_messages(incoming_df, corpus)
        if new_messages_df is not None:
            corpus.append_mail(new_messages_df, stream=batch_metadata["stream"])
        if not model_is_current(corpus, model_path, settings):
            rebuild_model(corpus, model_path, settings)

    checkpoint_path = f"{corpus_path}/checkpoints/refresh"
    return start_foreach_batch(
        filter_by_folder(messages, folder), process_batch, checkpoint_path, interval
    )
