"""The update cycle: read a mail folder, append to the corpus, rebuild the model and report."""

import logging
import time
from dataclasses import asdict, dataclass, fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from termtide.jobs.account_state import AccountState
from termtide.jobs.loads import batch_ids
from termtide.jobs.rebuild import rebuild_model
from termtide.operators.accounts import filter_by_account_folder
from termtide.operators.mail import clean_messages, filter_by_folder
from termtide.operators.model import model_metric_columns
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import new_scratch_path
from termtide.settings import (
    DEFAULT_MODEL,
    DEFAULT_RULES,
    MAIL_FOLDER,
    CleaningRules,
    ModelSettings,
)
from termtide.sources import tables
from termtide.sources.corpus import Corpus
from termtide.sources.mail_files import read_mail
from termtide.sources.models import save_report
from termtide.sources.notes import CommitLog
from termtide.sources.upserts import Keys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpdateCounts:
    """Ingestion counts and resulting model metrics for one update cycle."""

    n_appended: int
    n_fully_filtered: int
    chars_appended: int
    n_docs: int
    n_entries: int
    n_nonzero: int
    density_pct: float
    score_spark: float
    score_the: float
    score_absent: float


@dataclass(frozen=True)
class UpdateReport(UpdateCounts):
    """Update counts plus the completion time and the ingestion and rebuild durations."""

    updated_at: str
    retrieval_seconds: float
    extraction_seconds: float


_REPORT_SCHEMA = "batch_id bigint, " + ", ".join(
    f"{field.name} {'bigint' if field.type is int else 'double'}"
    for field in fields(UpdateCounts)
)


def _rebuild_and_report(
    corpus: Corpus, model_path: str, settings: ModelSettings, started_at: float
) -> UpdateReport:
    appended_at = time.perf_counter()
    model = rebuild_model(corpus, model_path, settings).rows
    rebuilt_at = time.perf_counter()
    metrics = (
        corpus.state()
        | model.agg(*model_metric_columns(settings.num_features)).first().asDict()
    )
    report = UpdateReport(
        **{field.name: metrics[field.name] for field in fields(UpdateCounts)},
        updated_at=datetime.now(timezone.utc).isoformat(timespec="seconds"),
        retrieval_seconds=round(appended_at - started_at, 3),
        extraction_seconds=round(rebuilt_at - appended_at, 3),
    )
    save_report(corpus.spark, model_path, asdict(report))
    log.info("updated %s from %s: %s", model_path, corpus.path, report)
    return report


def run_update(
    spark: SparkSession,
    mail_path: str,
    corpus_path: str,
    model_path: str,
    *,
    folder: str = MAIL_FOLDER,
    settings: ModelSettings = DEFAULT_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> UpdateReport:
    """Run one update over every message in the folder, including previously appended ones.

    ``mail_path`` is a folder of ``.eml`` exports or a Parquet table of raw messages. Messages
    without a readable body are skipped. The corpus is created if it is missing.
    """
    if not (mail_path and corpus_path and model_path):
        raise ValueError("an update needs a mail path, a corpus path and a model path")
    corpus = Corpus(spark, corpus_path)
    started_at = time.perf_counter()
    corpus.append_mail(clean_messages(read_mail(spark, mail_path, folder), rules))
    return _rebuild_and_report(corpus, model_path, settings, started_at)


def run_update_per_batch(
    messages: DataFrame,
    corpus: Corpus,
    model_path: str,
    *,
    folder: str = MAIL_FOLDER,
    settings: ModelSettings = DEFAULT_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one update per batch after the last reported batch and return all stored reports.

    The corpus records its last appended batch, so a job interrupted between an append and its
    report does not append that batch again on restart.
    """
    reports = CommitLog(corpus.spark, f"{corpus.path}/reports")
    last_reported_id = reports.last().get("batch_id")
    pending = (
        messages
        if last_reported_id is None
        else messages.filter(col("batch_id") > last_reported_id)
    )
    # Clean once and stage the result partitioned by batch to avoid rescanning raw mail each cycle.
    cleaned = clean_messages(filter_by_folder(pending, folder), rules).hint(
        "rebalance", "batch_id"
    )
    staged = tables.write_table(
        cleaned, new_scratch_path(corpus.spark, "mail"), "cleaned", "batch_id"
    )
    for batch_id in batch_ids(pending):
        started_at = time.perf_counter()
        if corpus.state().get("batch_id") != batch_id:
            corpus.append_mail(
                staged.filter(col("batch_id") == batch_id), batch_id=batch_id
            )
        report = _rebuild_and_report(corpus, model_path, settings, started_at)
        reports.add({"batch_id": batch_id, **asdict(report)})
    return corpus.spark.read.schema(_REPORT_SCHEMA).json(
        [reports.path] if reports.count() else []
    )


def run_account_updates(
    messages: DataFrame,
    accounts: DataFrame,
    corpus: Corpus,
    models_path: str,
    *,
    folder: str = MAIL_FOLDER,
    settings: ModelSettings = DEFAULT_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one update for every account and return the stored report, one row per rebuilt model.

    Only accounts with documents not yet covered by the saved models are rebuilt, incrementally
    from those documents. ``folder`` and ``settings.window_size`` are the defaults for accounts
    that do not override them.
    """
    state = AccountState(corpus.spark, models_path, settings)
    state_offset, published_offset = (
        t.ledger.last().get("n_appends", 0) for t in (state.table, state.models)
    )
    corpus.append_mail(
        clean_messages(
            filter_by_account_folder(
                repartition_small_input(messages), accounts, folder
            ),
            rules,
        )
    )

    metadata = {"n_appends": corpus.n_appends()}
    unpublished_docs = corpus.read(published_offset)
    processed_docs = corpus.read(until=state_offset) if state_offset else None
    changed_keys = state.add(
        corpus.read(state_offset), accounts, metadata, processed_docs
    )
    if published_offset < state_offset:
        changed_keys = Keys.of(unpublished_docs, "account_id")
    state.publish(changed_keys, metadata)

    report = (
        state.models.read(changed_keys)
        .unionByName(
            unpublished_docs.select("account_id", "msg_id"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(
            count("msg_id").alias("n_appended"),
            *model_metric_columns(settings.num_features),
        )
    )
    return tables.write_table(report, models_path, "report")
