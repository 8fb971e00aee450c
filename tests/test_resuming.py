"""Failure recovery and idempotency tests for jobs. All mail is synthetic."""

import pytest
from pyspark.sql.functions import lit

from termtide import ModelSettings
from termtide.jobs import loads, update
from termtide.jobs.rebuild import rebuild_model
from termtide.operators.mail import clean_messages
from termtide.operators.weighting import fit_idf
from termtide.sources import upserts
from termtide.sources.corpus import Corpus
from termtide.sources.models import load_account_models, load_model
from termtide.sources.notes import CommitLog
from termtide.sources.upserts import KeyedTable, Keys
from tests import plain
from tests.samples import part
from tests.support import (
    assert_rows_equal,
    make_corpus_df,
    make_df,
    make_mail_df,
    collect_rows,
    stopped_at_note,
)

INITIAL_TEXTS = ["the old spark", "the older one"]


def read_stored_texts(corpus):
    return [row.text for row in corpus.read().orderBy("position").collect()]


@pytest.fixture
def corpus(spark, tmp_path):
    seeded_corpus = Corpus(spark, f"{tmp_path}/not/yet/there")
    seeded_corpus.append_documents(make_corpus_df(spark, INITIAL_TEXTS, batch_id=99))
    return seeded_corpus


def test_commit_log_finds_latest_commit_and_rejects_conflicting_write(spark, tmp_path):
    for commit_number in range(11):
        assert CommitLog(spark, str(tmp_path)).count() == commit_number
        CommitLog(spark, str(tmp_path)).add({"number": commit_number})
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).add({}, number=10)
    assert CommitLog(spark, str(tmp_path)).last() == {"number": 10}


def test_append_preserves_duplicates_and_existing_files(spark, corpus):
    old_files = set(corpus.read().inputFiles())
    cleaned_df = clean_messages(make_mail_df(spark, [part("one"), part("two")]))
    for batch_df in (cleaned_df, cleaned_df.limit(0), cleaned_df):
        corpus.append_mail(batch_df)
    assert read_stored_texts(corpus) == [*INITIAL_TEXTS, "one", "two", "one", "two"]
    assert corpus.state()["n_docs"] == 6
    assert old_files < set(corpus.read().inputFiles())


def test_uncommitted_append_is_not_visible(spark, corpus):
    with stopped_at_note(1):
        corpus.append_documents(make_corpus_df(spark, ["half"]))
    assert read_stored_texts(corpus) == INITIAL_TEXTS
    corpus.append_documents(make_corpus_df(spark, ["whole"]))
    assert read_stored_texts(corpus) == [*INITIAL_TEXTS, "whole"]


def test_rebuild_does_not_reread_processed_documents(spark, corpus, tmp_path):
    rebuild_model(corpus, f"{tmp_path}/model")
    for file in tmp_path.glob("not/yet/there/documents/*/*.parquet"):
        file.write_bytes(b"spoilt on purpose")
    corpus.append_documents(make_corpus_df(spark, ["new spark"]))
    saved_model = rebuild_model(corpus, f"{tmp_path}/model")
    assert_rows_equal(
        saved_model.rows.select("bucket", "score"),
        plain.model([*INITIAL_TEXTS, "new spark"]).items(),
    )


def test_changed_settings_trigger_full_rebuild(corpus, tmp_path):
    rebuild_model(corpus, f"{tmp_path}/model")
    saved_model = rebuild_model(
        corpus, f"{tmp_path}/model", ModelSettings(50, 3, 1, "latest")
    )
    assert_rows_equal(
        saved_model.rows.select("bucket", "score"),
        plain.model(INITIAL_TEXTS, 1, True, 50).items(),
    )


@pytest.mark.parametrize("note", [1, 2, 3, 4, 5, 6, 7])
def test_batch_updates_resume_after_failure_at_any_commit(
    spark, corpus, tmp_path, note
):
    messages_df = make_mail_df(spark, [part("new spark")], 1).union(
        make_mail_df(spark, [part("> all")], 2)
    )
    with stopped_at_note(note):
        update.run_update_per_batch(messages_df, corpus, f"{tmp_path}/model")
    reports_df = update.run_update_per_batch(messages_df, corpus, f"{tmp_path}/model")
    assert_rows_equal(
        reports_df.select(reports_df.columns[:5]), [(1, 1, 0, 10, 3), (2, 1, 1, 1, 4)]
    )
    model_df = load_model(spark, f"{tmp_path}/model").rows.select("bucket", "score")
    assert_rows_equal(model_df, plain.model([*INITIAL_TEXTS, "new spark", ""]).items())


def test_updates_models_only_for_accounts_with_new_mail(spark, corpus, tmp_path):
    def run_updates(window_size, messages_df):
        accounts = [(n, "box@mail.example", None, window_size) for n in (1, 2)]
        accounts = make_df(spark, "mail_accounts", accounts)
        report_df = update.run_account_updates(
            messages_df, accounts, corpus, f"{tmp_path}/models"
        )
        return sorted(
            collect_rows(report_df.select("account_id", "n_appended", "n_entries"))
        )

    first_mail_df = make_mail_df(spark, [part("aaa"), part("bbb")], account_id=2)
    assert run_updates(5, first_mail_df) == [(1, 0, 5), (2, 2, 2)]
    assert run_updates(1, make_mail_df(spark, [part("ccc")], account_id=2)) == [
        (2, 1, 1)
    ]
    expected = [(1, *entry) for entry in plain.model(INITIAL_TEXTS).items()]
    expected += [(2, *entry) for entry in plain.model(["aaa", "bbb", "ccc"], 1).items()]
    models_df = load_account_models(spark, f"{tmp_path}/models").rows
    assert_rows_equal(models_df.select("account_id", "bucket", "score"), expected)


def update_one_account(corpus, path, window_size, *texts):
    spark = corpus.spark
    account_rows = [(1, "box@mail.example", None, window_size)]
    accounts_df = make_df(spark, "mail_accounts", account_rows)
    update.run_account_updates(
        make_mail_df(spark, map(part, texts)), accounts_df, corpus, path
    )
    return load_account_models(spark, path).rows.select("bucket", "score")


def test_incremental_account_updates_count_all_documents_without_rereading_text(
    corpus, tmp_path
):
    update_one_account(corpus, f"{tmp_path}/models", 3)
    for file in tmp_path.glob("not/yet/there/documents/*/*.parquet"):
        file.write_bytes(b"spoilt on purpose")
    update_one_account(corpus, f"{tmp_path}/models", 3, "new spark", "outside")
    model_df = update_one_account(corpus, f"{tmp_path}/models", 3, "the last")
    assert_rows_equal(
        model_df,
        plain.model([*INITIAL_TEXTS, "new spark", "outside", "the last"], 3).items(),
    )


def test_enlarged_window_is_backfilled_after_failure(corpus, tmp_path):
    update_one_account(corpus, f"{tmp_path}/models", 1)
    with stopped_at_note(3):
        update_one_account(corpus, f"{tmp_path}/models", 2, "new spark")
    model_df = update_one_account(corpus, f"{tmp_path}/models", 2)
    assert_rows_equal(model_df, plain.model([*INITIAL_TEXTS, "new spark"], 2).items())


def increment_counters(table, keys_df, step):
    table.update(
        Keys.of(keys_df, "id"), lambda df: df.withColumn("n", df.n + 1), {"step": step}
    )


@pytest.fixture
def counters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", "id")
    table.overwrite(spark.range(2000).withColumn("n", lit(0)), {"step": 0})
    return table


@pytest.mark.parametrize(("written", "n_keys"), [(False, 3), (True, 1500)])
def test_keyed_update_is_applied_exactly_once(spark, counters, written, n_keys):
    with stopped_at_note(1, written):
        increment_counters(counters, spark.range(n_keys), 1)
    increment_counters(counters, spark.range(n_keys), 1)
    increment_counters(counters, spark.range(n_keys), 1)
    assert_rows_equal(
        counters.read(), [(key, int(key < n_keys)) for key in range(2000)]
    )


def test_keyed_update_deletes_key_without_rewriting_other_keys(
    spark, counters, tmp_path
):
    old_files = set(tmp_path.glob("*/*.parquet"))
    counters.update(Keys.of(spark.range(1), "id"), lambda df: df.limit(0), {"step": 1})
    assert_rows_equal(counters.read(), [(key, 0) for key in range(1, 2000)])
    assert old_files < (all_files := set(tmp_path.glob("*/*.parquet")))
    assert spark.read.parquet(*map(str, all_files - old_files)).count() == 1


def test_keyed_updates_compact_version_directories(
    spark, counters, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_MAX_FOLDERS", 2)
    (base_dir,) = tmp_path.glob("version-*")
    counters.update(
        Keys.of(spark.range(9, 10), "id"), lambda df: df.limit(0), {"step": -1}
    )
    for step in range(1, 5):
        increment_counters(counters, spark.range(step), step)
    assert_rows_equal(
        counters.read(), [(key, max(4 - key, 0)) for key in range(2000) if key != 9]
    )
    assert base_dir.exists()
    assert len(list(tmp_path.glob("version-*"))) == 3


def test_mail_merge_is_idempotent(spark, tmp_path):
    table = loads.DeduplicatedMailStore(spark, str(tmp_path))
    first_df = make_mail_df(spark, [part("first"), None], 1)
    second_df = make_mail_df(spark, [part("changed"), part("late")], 2)
    table.merge(first_df)
    with stopped_at_note(1):
        table.merge(second_df)
    for batch_df in (second_df.union(second_df), second_df, first_df):
        table.merge(batch_df)
    assert_rows_equal(table.read(), [(0, 1, 1, 2, 2, "first"), (1, 1, 2, 2, 1, "late")])


def test_bucket_count_merge_is_order_independent_and_idempotent(spark, tmp_path):
    first_df = make_corpus_df(spark, INITIAL_TEXTS, batch_id=1)
    second_df = make_corpus_df(spark, ["the", None], batch_id=2)
    counts = loads.BucketCounts(spark, str(tmp_path))
    counts.merge(second_df)
    with stopped_at_note(1):
        counts.merge(first_df)
    counts.merge(first_df.union(second_df))
    counts.merge(first_df)
    assert counts.merged_batches() == [1, 2]
    expected_df = fit_idf(first_df.union(second_df))
    assert_rows_equal(
        counts.read().select(expected_df.columns), collect_rows(expected_df)
    )
    with pytest.raises(ValueError, match="were built with"):
        loads.BucketCounts(spark, str(tmp_path), ModelSettings(num_features=1000))


def test_vocabulary_sketches_are_built_incrementally(spark, tmp_path):
    for batch_id, texts in [
        (2, INITIAL_TEXTS),
        (1, [None]),
        (3, ["the new"]),
        (2, INITIAL_TEXTS),
    ]:
        loads.VocabularySketches(spark, str(tmp_path)).merge(
            make_corpus_df(spark, texts, 1, batch_id)
        )
    growth_df = loads.VocabularySketches(spark, str(tmp_path)).growth()
    assert_rows_equal(growth_df, [(1, 1, 0, 0), (2, 3, 5, 5), (3, 4, 6, 6)])
