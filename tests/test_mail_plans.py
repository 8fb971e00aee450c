"""Validate queries on raw messages against the standard library's email parser."""

from collections import defaultdict

from termtide.plans import mail, scoring
from tests import plain
from tests.support import assert_rows_equal


def _iter_messages_with_parts(data_dir):
    for row in plain.table(data_dir, "mail_messages"):
        if row["content"] is not None:
            message = plain.parse_message(row["content"])
            yield row, plain.is_multipart(message), plain.parts(message)


def _extract_bodies(data_dir):
    messages = plain.table(data_dir, "mail_messages")
    return [
        (row["msg_id"], row["batch_id"], *plain.body(row["content"]))
        for row in messages
    ]


def test_decode_messages(spark, data_dir):
    expected = [
        (
            row["msg_id"],
            row["batch_id"],
            is_multipart,
            index,
            p.get_content_type(),
            *plain.decode_part(p),
        )
        for row, is_multipart, parts in _iter_messages_with_parts(data_dir)
        for index, p in enumerate(parts)
    ]
    assert_rows_equal(mail.decode_messages(spark, data_dir), expected)


def test_extract_bodies(spark, data_dir):
    assert_rows_equal(mail.extract_bodies(spark, data_dir), _extract_bodies(data_dir))


def test_drop_undecodable(spark, data_dir):
    expected = [row[:3] for row in _extract_bodies(data_dir) if row[2] != "undecodable"]
    assert_rows_equal(mail.drop_undecodable(spark, data_dir), expected)


def test_multipart_and_singlepart_bodies(spark, data_dir):
    expected = {True: [], False: []}
    for row, is_multipart, _ in _iter_messages_with_parts(data_dir):
        if body := plain.body(row["content"])[1]:
            expected[is_multipart].append((row["msg_id"], row["batch_id"], body))
    assert_rows_equal(mail.multipart_body(spark, data_dir), expected[True])
    assert_rows_equal(mail.singlepart_body(spark, data_dir), expected[False])


def test_clean_messages(spark, data_dir):
    cleaned = plain.clean_messages(plain.table(data_dir, "mail_messages"))
    expected = [
        (r["msg_id"], r["batch_id"], r["text"], r["fully_filtered"]) for r in cleaned
    ]
    assert_rows_equal(mail.clean_messages(spark, data_dir), expected)


def test_sync_corpus(spark, data_dir):
    cleaned = plain.clean_messages(plain.read_folder_mail(data_dir))
    batches_by_msg_id = defaultdict(set)
    for row in cleaned:
        batches_by_msg_id[row["msg_id"]].add(row["batch_id"])
    expected = [
        (
            row["msg_id"],
            row["account_id"],
            min(batch_ids),
            max(batch_ids),
            len(batch_ids),
            row["text"],
        )
        for row in plain.deduplicate_messages(cleaned)
        for batch_ids in [batches_by_msg_id[row["msg_id"]]]
    ]
    assert_rows_equal(mail.sync_corpus(spark, data_dir), expected)


def test_ingest_stats(spark, data_dir):
    messages_and_runs = plain.table(data_dir, "mail_messages") + plain.table(
        data_dir, "fetch_runs"
    )
    messages = plain.read_folder_mail(data_dir)
    expected = []
    for batch_id in {row["batch_id"] for row in messages_and_runs}:
        fetched = [row for row in messages if row["batch_id"] == batch_id]
        previous_msg_ids = {
            row["msg_id"] for row in messages if row["batch_id"] < batch_id
        }
        cleaned = plain.clean_messages(fetched)
        n_undecodable = sum(
            plain.body(row["content"])[0] == "undecodable" for row in fetched
        )
        expected.append(
            (
                batch_id,
                len(fetched),
                sum(row["msg_id"] in previous_msg_ids for row in fetched),
                len(cleaned),
                sum(row["fully_filtered"] for row in cleaned),
                sum(len(row["text"]) + 1 for row in cleaned),
                n_undecodable,
                len(fetched) - len(cleaned) - n_undecodable,
            )
        )
    assert_rows_equal(mail.ingest_stats(spark, data_dir), expected)


def test_lost_text_audit(spark, data_dir):
    def count_plain_text_parts(part):
        if plain.is_multipart(part):
            return sum(map(count_plain_text_parts, plain.parts(part)))
        return part.get_content_type() == "text/plain"

    expected = set()
    for row, is_multipart, parts in _iter_messages_with_parts(data_dir):
        top_level = [part for part in parts if part.get_content_type() == "text/plain"]
        total = sum(map(count_plain_text_parts, parts))
        if is_multipart and total > min(len(top_level), 1):
            last_is_attachment = (
                top_level and top_level[-1].get_content_disposition() == "attachment"
            )
            top_level_finding = (
                "attachment_wins" if last_is_attachment else "other_text_ignored"
            )
            finding = top_level_finding if top_level else "nested_only"
            expected.add(
                (
                    row["msg_id"],
                    row["batch_id"],
                    len(top_level),
                    total - len(top_level),
                    finding,
                )
            )
    assert_rows_equal(mail.lost_text_audit(spark, data_dir), expected)


def test_charset_stats(spark, data_dir):
    groups = defaultdict(list)
    for row, _, parts in _iter_messages_with_parts(data_dir):
        for part in parts:
            encoding = part.get("content-transfer-encoding", "none").lower()
            key = (
                part.get_content_type(),
                part.get_content_charset() or "none",
                encoding,
            )
            text, failed = plain.decode_part(part)
            groups[key].append(
                (row["msg_id"], failed, "\N{REPLACEMENT CHARACTER}" in (text or ""))
            )
    expected = [
        (*key, len(ids), len(set(ids)), sum(failed), sum(has_replacement_char))
        for key, records in groups.items()
        for ids, failed, has_replacement_char in [zip(*records)]
    ]
    assert_rows_equal(mail.charset_census(spark, data_dir), expected)


def test_score_messages(spark, data_dir):
    model = plain.model(plain.texts(plain.corpus(data_dir)))
    expected = []
    for row in plain.deduplicate_messages(
        plain.clean_messages(plain.table(data_dir, "mail_messages"))
    ):
        buckets = [plain.bucket(token) for token in plain.tokens(row["text"])]
        matched_scores = [model[bucket] for bucket in buckets if bucket in model]
        mean = sum(matched_scores) / len(buckets) if buckets else 0.0
        expected.append(
            (
                row["msg_id"],
                len(buckets),
                len(matched_scores),
                sum(matched_scores),
                mean,
            )
        )
    assert_rows_equal(scoring.score_messages(spark, data_dir), expected)
