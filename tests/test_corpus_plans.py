"""Tests for the corpus read, append and update queries against brute-force reference results."""

from collections import defaultdict

import pytest

from termtide.plans import corpus, models, updates
from tests import plain
from tests.support import assert_rows_equal


def _read_files(data_dir, framed):
    files = [
        row for row in plain.table(data_dir, "corpus_files") if row["framed"] == framed
    ]
    return sorted((row["file_id"], row["content"]) for row in files)


def _parse_framed_records(content):
    while content:
        width = 0 if content[0] < 0x80 else 0x90 - content[0]
        length = int.from_bytes(content[1 : 1 + width], "big") if width else content[0]
        if (
            not (content[0] < 0x80 or 1 <= width <= 4)
            or len(content) < 1 + width + length
        ):
            return
        yield content[1 + width :][:length].decode(errors="replace")
        content = content[1 + width + length :]


def test_scan_corpus(spark, data_dir):
    expected = [
        (file_id, line_no, line)
        for file_id, content in _read_files(data_dir, framed=False)
        for line_no, line in enumerate(plain.decode_file_lines(content), 1)
    ]
    assert_rows_equal(corpus.scan_corpus(spark, data_dir), expected)


def test_relevance_model_from_files(spark, data_dir):
    lines = [
        line
        for _, raw in _read_files(data_dir, framed=False)
        for line in plain.decode_file_lines(raw)
    ]
    assert_rows_equal(
        models.relevance_model_from_files(spark, data_dir), plain.model(lines).items()
    )


def test_migrate_framed_corpus(spark, data_dir):
    expected = []
    for file_id, content in _read_files(data_dir, framed=True):
        lines = [
            (append_no, "" if line == "null" else line)
            for append_no, text in enumerate(_parse_framed_records(content), 1)
            if text
            for line in text.removesuffix("\n").split("\n")
        ]
        expected += [
            (file_id, append_no, line_no, line)
            for line_no, (append_no, line) in enumerate(lines, 1)
        ]
    assert_rows_equal(corpus.migrate_framed_corpus(spark, data_dir), expected)


@pytest.mark.parametrize("query", [corpus.append_corpus, corpus.merge_corpus])
def test_mail_is_appended_after_existing_documents(spark, data_dir, query):
    all_docs = plain.corpus(data_dir) + plain.clean_messages(
        plain.read_folder_mail(data_dir)
    )
    expected = [
        (line_no, row.get("doc_id"), row.get("msg_id"), row["batch_id"], row["text"])
        for line_no, row in enumerate(all_docs, 1)
    ]
    assert_rows_equal(query(spark, data_dir), expected)


def test_update_model(spark, data_dir):
    all_docs = plain.corpus(data_dir) + plain.clean_messages(
        plain.read_folder_mail(data_dir)
    )
    assert_rows_equal(
        updates.update_model(spark, data_dir),
        plain.model(plain.texts(all_docs)).items(),
    )


def test_update_cycle_reports(spark, data_dir):
    texts = plain.texts(plain.corpus(data_dir))
    expected = []
    cleaned = plain.clean_messages(plain.read_folder_mail(data_dir))
    for batch_id in sorted(
        {row["batch_id"] for row in plain.table(data_dir, "mail_messages")}
    ):
        batch_rows = [row for row in cleaned if row["batch_id"] == batch_id]
        texts += plain.texts(batch_rows)
        model = plain.model(texts)
        expected.append(
            (
                batch_id,
                len(batch_rows),
                sum(row["fully_filtered"] for row in batch_rows),
                sum(len(row["text"]) + 1 for row in batch_rows),
                len(texts),
                len(model),
                sum(score > 0 for score in model.values()),
                100 * len(model) / plain.NUM_FEATURES,
                *[model.get(bucket, 0.0) for bucket in (586461, 114801, 216336)],
            )
        )
    assert_rows_equal(updates.update_cycle_reports(spark, data_dir), expected)


def test_update_account_models(spark, data_dir):
    accounts = plain.table(data_dir, "mail_accounts")
    settings = defaultdict(dict, {row["account_id"]: row for row in accounts})
    folder_messages = [
        row
        for row in plain.table(data_dir, "mail_messages")
        if row["folder"] == (settings[row["account_id"]].get("folder") or plain.FOLDER)
    ]
    texts_by_account, expected = defaultdict(list), []
    for row in plain.corpus(data_dir) + plain.clean_messages(folder_messages):
        texts_by_account[row["account_id"]].append(row["text"])
    for account_id, texts in texts_by_account.items():
        window_size = max(settings[account_id].get("window_size") or 0, 0) or 500
        expected += [
            (account_id, *entry) for entry in plain.model(texts, window_size).items()
        ]
    assert_rows_equal(updates.update_account_models(spark, data_dir), expected)
