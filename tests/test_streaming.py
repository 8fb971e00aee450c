"""Streaming tests covering multiple triggers, failures and restarts. All mail is synthetic."""

import math
import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from termtide import ModelSettings
from termtide.jobs.build import build_model
from termtide.jobs.rebuild import rebuild_model
from termtide.operators.weighting import fit_idf
from termtide.settings import DEFAULT_MODEL
from termtide.sources import upserts
from termtide.sources.corpus import Corpus
from termtide.sources.models import load_account_models, load_model, save_idf
from termtide.sources.tables import stream_as
from termtide.sources.upserts import Keys
from termtide.streaming import accounts, bodies, ingest, refresh
from tests import plain
from tests.samples import FOLDER, UNKNOWN_CHARSET_CONTENT_TYPE, at, part
from tests.support import (
    assert_rows_equal,
    configured,
    make_corpus_df,
    make_df,
    metered,
    get_physical_plan,
    stopped_at_note,
)

INITIAL_TEXTS = ["the old spark", "the older one"]


class FileStreamHarness:
    """Writes a table's rows to a landing directory and runs a streaming query to process them."""

    def __init__(self, spark, folder, table, start_query):
        self.spark = spark
        self.path = f"{folder}/landing"
        self.table = table
        self.start = start_query

    def deliver(self, *rows, modified=None):
        old_files = set(Path(self.path).glob("*"))
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )
        for file in (
            set(Path(self.path).glob("*")) - old_files if modified is not None else ()
        ):
            os.utime(file, (modified, modified))
        return self

    def drain(self):
        self.start(stream_as(self.spark, self.path, self.table, 1)).awaitTermination()


def fetch(msg_id, batch_id, content, hours=0, folder=FOLDER):
    return msg_id, 1, folder, batch_id, at(hours), content


@pytest.mark.parametrize("note", [1, 2, 4])
def test_refresh_appends_each_message_exactly_once_in_corpus_order(
    spark, tmp_path, note
):
    corpus = Corpus(spark, f"{tmp_path}/corpus")
    model_path = f"{tmp_path}/model"
    corpus.append_documents(make_corpus_df(spark, INITIAL_TEXTS))
    settings = ModelSettings(window_size=2, window_side="latest")

    def start_query(stream_df):
        paths = corpus.path, model_path
        return refresh.refresh_model(
            stream_df, *paths, interval=None, settings=settings
        )

    harness = FileStreamHarness(spark, tmp_path, "mail_messages", start_query)
    harness.deliver(fetch(1, 1, part("noon spark"), 12), fetch(2, 1, None)).drain()
    harness.deliver(
        fetch(3, 1, part("the morning"), 6),
        fetch(1, 2, part("fetched again")),
        fetch(2, 3, part("third try")),
        fetch(2, 2, part("second try")),
        fetch(4, 2, part("elsewhere"), folder="Sent"),
    )
    with stopped_at_note(note):
        harness.drain()
    harness.drain()
    texts = [*INITIAL_TEXTS, "the morning", "noon spark", "second try"]
    assert [row.text for row in corpus.read().orderBy("position").collect()] == texts
    model_df = load_model(spark, model_path).rows
    assert_rows_equal(
        model_df.select("bucket", "score"), plain.model(texts, 2, latest=True).items()
    )

    harness.deliver(fetch(1, 4, part("nothing new"))).drain()
    assert load_model(spark, model_path).rows.inputFiles() == model_df.inputFiles()


def test_refresh_deduplicates_against_compacted_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "_APPENDS_PER_BUNDLE", 2)
    path = str(tmp_path)
    start_query = partial(
        refresh.refresh_model, corpus_path=path, model_path=path, interval=None
    )
    harness = FileStreamHarness(spark, tmp_path, "mail_messages", start_query)
    for batch_id in range(1, 5):
        harness.deliver(
            *[fetch(msg_id, batch_id, part("text")) for msg_id in range(batch_id)]
        )
    harness.drain()
    for summary_glob in ("frequencies/*", "windows/*", "scores"):
        assert len(list(tmp_path.glob(f"{summary_glob}/version-*"))) == 2
    lookup_keys = Keys.of(spark.range(2).toDF("msg_id"), "msg_id")
    stored_ids_df = refresh.find_stored_ids(Corpus(spark, path), lookup_keys)
    assert_rows_equal(stored_ids_df, [(0,), (1,)])
    assert any("sorted_ids" in file for file in stored_ids_df.inputFiles())
    assert get_physical_plan(stored_ids_df).count("FileScan") == get_physical_plan(
        stored_ids_df
    ).count("In(msg_id, [")
    corpus_df = Corpus(spark, path).read().select("msg_id", "batch_id")
    assert_rows_equal(corpus_df, [(msg_id, msg_id + 1) for msg_id in range(4)])


def test_imported_corpus_is_read_once_when_new_mail_fills_window(spark, tmp_path):
    path = str(tmp_path)
    old_texts = INITIAL_TEXTS * 500
    new_texts = ["new spark", "the newest"]
    settings = ModelSettings(window_size=2, window_side="latest")
    start_query = partial(
        refresh.refresh_model, corpus_path=path, model_path=path, interval=None
    )
    harness = FileStreamHarness(
        spark, tmp_path, "mail_messages", partial(start_query, settings=settings)
    )
    harness.deliver(
        *[fetch(msg_id, 1, part(text)) for msg_id, text in enumerate(new_texts)]
    )
    with metered(spark) as row_counts:
        Corpus(spark, path).append_documents(make_corpus_df(spark, old_texts))
        harness.drain()
    assert len(old_texts) <= row_counts["read"] < 1.5 * len(old_texts)
    model_df = load_model(spark, path).rows.select("bucket", "score")
    assert_rows_equal(
        model_df, plain.model(old_texts + new_texts, 2, latest=True).items()
    )


def test_refresh_handles_edge_case_mail_and_window_overlapping_imported_documents(
    spark, tmp_path
):
    corpus = Corpus(spark, str(tmp_path))
    path = str(tmp_path)
    corpus.append_documents(make_corpus_df(spark, [*INITIAL_TEXTS, None]))
    corpus.append_documents(make_corpus_df(spark, []))
    settings = ModelSettings(window_size=5, window_side="latest")
    start_query = partial(
        refresh.refresh_model, corpus_path=path, model_path=path, interval=None
    )
    harness = FileStreamHarness(
        spark, tmp_path, "mail_messages", partial(start_query, settings=settings)
    )
    null_id_row = fetch(None, 1, part("without id"), None)
    quoted_row = fetch(1, 1, part("> all"))
    harness.deliver().deliver(
        null_id_row, null_id_row, quoted_row, quoted_row, fetch(2, 1, None)
    ).drain()
    harness.deliver(null_id_row, quoted_row).drain()
    expected_counts = {
        "n_docs": 6,
        "n_appended": 1,
        "n_fully_filtered": 0,
        "chars_appended": 11,
    }
    assert expected_counts.items() <= corpus.state().items()
    assert corpus.n_appends() == 4
    # Messages with a null ID are never deduplicated against stored messages.
    texts = [*INITIAL_TEXTS, "", "without id", "without id", ""]
    model_df = load_model(spark, path).rows.select("bucket", "score")
    assert_rows_equal(model_df, plain.model(texts, 5, latest=True).items())


def test_refresh_keeps_running_with_processing_time_trigger(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "mail_messages", None).deliver(
        fetch(1, 1, part("one"))
    )
    stream_df = stream_as(spark, harness.path, harness.table)
    query = refresh.refresh_model(
        stream_df, f"{tmp_path}/c", f"{tmp_path}/m", interval="1 second"
    )
    try:
        query.processAllAvailable()
        harness.deliver(fetch(2, 1, part("two")))
        query.processAllAvailable()
    finally:
        query.stop()
    model_df = load_model(spark, f"{tmp_path}/m").rows.select("bucket", "score")
    assert_rows_equal(model_df, plain.model(["one", "two"]).items())


def test_ingest_deduplicates_fetches_regardless_of_lateness(spark, tmp_path):
    path = f"{tmp_path}/out"
    undecodable_content = part("lost", UNKNOWN_CHARSET_CONTENT_TYPE)
    start_query = partial(ingest.ingest_mail, path=path, interval=None)
    harness = FileStreamHarness(spark, tmp_path, "mail_messages", start_query)
    valid_row = fetch(1, 1, part("hi!"), None)
    invalid_row = fetch(2, 1, undecodable_content, -90_000)
    harness.deliver(valid_row, valid_row, invalid_row).deliver(
        fetch(3, 1, part("no"), folder="Sent")
    ).drain()
    harness.deliver(invalid_row, valid_row, fetch(1, 2, part("> all"))).drain()
    columns = ("msg_id", "batch_id", "status", "text", "content")
    accepted_df = ingest.read_fetches(spark, path, "accepted").select(*columns)
    assert_rows_equal(accepted_df, [(1, 1, "ok", "hi ", None), (1, 2, "ok", "", None)])
    quarantined_df = ingest.read_fetches(spark, path, "quarantine").select(*columns)
    assert_rows_equal(
        quarantined_df, [(2, 1, "undecodable", None, undecodable_content)]
    )


def test_ingest_uses_rocksdb_state_and_appends_files_of_any_age_to_corpus(
    spark, tmp_path
):
    path = f"{tmp_path}/out"
    texts = ["on time", "month late", "ancient"]
    harness = FileStreamHarness(
        spark, tmp_path, "mail_messages", partial(ingest.ingest_mail, path=path)
    )
    harness.deliver(fetch(0, 1, part(texts[0])))
    query = harness.start(
        stream_as(spark, harness.path, harness.table), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    harness.deliver(fetch(1, 1, part(texts[1])), modified=time.time() - 30 * 86_400)
    harness.deliver(fetch(2, 1, part(texts[2])), modified=0)
    harness.start = partial(harness.start, interval=None)
    harness.drain()
    harness.drain()
    saved_model = rebuild_model(Corpus(spark, path), f"{tmp_path}/model")
    assert_rows_equal(
        saved_model.rows.select("bucket", "score"), plain.model(texts).items()
    )


@pytest.mark.parametrize(("note", "written"), [(1, False), (1, True), (2, True)])
def test_account_models_update_as_windows_slide(spark, tmp_path, note, written):
    accounts_df = make_df(
        spark, "mail_accounts", [(n, "box@mail.example", None, 1) for n in (1, 2)]
    )

    def start_query(stream_df):
        return accounts.maintain_account_models(
            stream_df, accounts_df, f"{tmp_path}/out", interval=None
        )

    def make_document(doc_id, account_id, text):
        return doc_id, account_id, 1, None, text

    harness = FileStreamHarness(spark, tmp_path, "corpus_docs", start_query)
    harness.deliver(
        make_document(5, 1, "aaa bbb"),
        make_document(6, 2, "leaves"),
        make_document(7, 3, "stays"),
    )
    harness.drain()
    old_files = set(tmp_path.glob("out/*/*/*.parquet"))
    harness.deliver(
        make_document(9, 1, "bbb ccc"),
        make_document(1, 1, "late ccc"),
        make_document(8, 2, None),
    )
    with stopped_at_note(note, written):
        harness.drain()
    harness.drain()
    new_files = map(str, set(tmp_path.glob("out/*/*/*.parquet")) - old_files)
    assert_rows_equal(
        spark.read.parquet(*new_files).select("account_id").distinct(), [(1,), (2,)]
    )
    first_account_model = plain.model(
        ["late ccc", "aaa bbb", "bbb ccc"], 1, latest=True
    )
    expected = [(1, *entry) for entry in first_account_model.items()] + [
        (3, plain.bucket("stays"), 0.0)
    ]
    models_df = load_account_models(spark, f"{tmp_path}/out").rows
    assert_rows_equal(models_df.select("account_id", "bucket", "score"), expected)


def make_account_stream_harness(spark, folder, window_size):
    accounts_df = make_df(
        spark, "mail_accounts", [(1, "box@mail.example", None, window_size)]
    )

    def start_query(stream_df):
        return accounts.maintain_account_models(
            stream_df, accounts_df, f"{folder}/out", interval=None
        )

    return FileStreamHarness(spark, folder, "corpus_docs", start_query)


def test_trigger_reads_old_and_new_account_state_about_once(spark, tmp_path):
    words = [f"word{n}" for n in range(5_000)]
    harness = make_account_stream_harness(spark, tmp_path, 1)
    with configured(spark, {"parquet.page.row.count.limit": "100"}):
        harness.deliver((1, 1, 1, None, " ".join(words))).drain()
        harness.deliver((2, 1, 1, None, words[0]))
        with metered(spark) as row_counts:
            harness.drain()
    assert len(words) < row_counts["read"] < 2.5 * len(words)
    models_df = load_account_models(spark, f"{tmp_path}/out").rows
    assert_rows_equal(models_df, [(1, plain.bucket(words[0]), 0.0, 2, 1)])


def test_account_models_handle_edge_case_documents_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_MAX_FOLDERS", 2)
    harness = make_account_stream_harness(spark, tmp_path, 2)
    duplicate_row = (5, 1, 1, None, "aaa bbb")
    harness.deliver(duplicate_row, (1, 1, 1, None, None), (2, None, 1, None, "nobody"))
    harness.deliver(
        (3, 2, 1, None, "ccc"), (None, 1, 1, None, "aaa"), (4, 3, 1, None, "")
    )
    harness.deliver(
        duplicate_row, (6, 1, 1, None, "ddd"), (7, None, 1, None, None)
    ).deliver().drain()
    # Both copies of the duplicated document at the window boundary are included in the window.
    first_account_model = plain.model(
        ["aaa", "", "aaa bbb", "aaa bbb", "ddd"], 3, latest=True
    )
    expected = [(1, *entry, 5, 2) for entry in first_account_model.items()]
    models_df = load_account_models(spark, f"{tmp_path}/out").rows
    assert_rows_equal(models_df, [*expected, (2, plain.bucket("ccc"), 0.0, 1, 500)])


@pytest.mark.parametrize("note", [1, 2])
def test_late_mail_updates_model_for_its_utc_event_date(spark, tmp_path, note):
    path = str(tmp_path)
    save_idf(
        fit_idf(make_corpus_df(spark, INITIAL_TEXTS)),
        path,
        DEFAULT_MODEL,
        len(INITIAL_TEXTS),
    )

    def start_query(stream_df):
        return bodies.maintain_daily_models(stream_df, path, path, interval=None)

    harness = FileStreamHarness(spark, tmp_path, "mail_bodies", start_query)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        harness.deliver(
            (1, 1, at(23.5), "spark spark"), (2, 1, at(24), "unseen")
        ).drain()
        harness.deliver((3, 1, at(0), "Spark\n> quoted")).deliver(
            (4, 1, None, "no day")
        )
        with stopped_at_note(note):
            harness.drain()
        harness.drain()
    expected = [
        (date(2024, 2, 14), plain.bucket("spark"), 3, 2, 3 * math.log(3 / 2)),
        (date(2024, 2, 15), plain.bucket("unseen"), 1, 1, math.log(3)),
    ]
    assert_rows_equal(bodies.daily_model_table(spark, path).read(), expected)


@pytest.mark.parametrize("written", [False, True])
def test_each_body_is_scored_exactly_once_with_saved_num_features(
    spark, tmp_path, written
):
    path = str(tmp_path)
    build_model(
        make_corpus_df(spark, INITIAL_TEXTS), path, ModelSettings(num_features=1000)
    )
    start_query = partial(
        bodies.score_bodies, model_path=path, path=path, interval=None
    )
    harness = FileStreamHarness(spark, tmp_path, "mail_bodies", start_query)
    harness.deliver((1, 1, None, "spark unknown")).deliver((2, 1, None, None))
    with stopped_at_note(2, written):
        harness.drain()
    harness.drain()
    assert_rows_equal(
        bodies.score_table(spark, path).read(), [(1, 2, math.log(1.5) / 2), (2, 0, 0.0)]
    )


def test_rejects_append_to_table_owned_by_another_checkpoint(spark, tmp_path):
    path = str(tmp_path)
    build_model(make_corpus_df(spark, INITIAL_TEXTS), path)
    table = bodies.score_table(spark, path)
    table.append(
        spark.range(1).toDF("body_id"), {"stream": "an earlier one", "trigger": 0}
    )
    start_query = partial(
        bodies.score_bodies, model_path=path, path=path, interval=None
    )
    with pytest.raises(Exception, match="belongs to another checkpoint"):
        FileStreamHarness(spark, tmp_path, "mail_bodies", start_query).deliver(
            (0, 1, None, "spark")
        ).drain()
    assert table.read().count() == 1
