"""Tests for body selection and decoding. All messages, valid or corrupted, are synthetic."""

import random

import pytest

from termtide import CleaningRules
from termtide.jobs import quarantine
from termtide.operators import mail, mail_audits
from tests.samples import (
    BASE64_HEADER,
    MESSAGES,
    QUOTED_PRINTABLE_HEADER,
    multipart,
    part,
)
from tests.support import assert_rows_equal, make_mail_df

MESSAGE_CONTENTS = [content for content, _, _ in MESSAGES.values()]


def test_extracts_status_and_body_for_each_message_structure(spark):
    rows = (
        mail.with_body(make_mail_df(spark, MESSAGE_CONTENTS))
        .orderBy("msg_id")
        .collect()
    )
    actual = {name: (row.status, row.body) for name, row in zip(MESSAGES, rows)}
    assert actual == {name: case[1:] for name, case in MESSAGES.items()}


@pytest.mark.parametrize(
    ("content", "body"),
    [
        (part("aGVsbG8", "text/plain", BASE64_HEADER), "hello"),
        (part("aGVs\r\nb", "text/plain", BASE64_HEADER), "hel"),
        (part("hi".encode("utf-16-be"), "text/plain; charset=UTF-16"), "hi"),
        (
            part(b"\xff\xfe" + "hi".encode("utf-16-le"), "text/plain; charset=UTF-16"),
            "hi",
        ),
        (part("a+2AA-b", "text/plain; charset=utf-7"), "a\N{REPLACEMENT CHARACTER}b"),
        (part("fine", 'text/plain; charset=""'), "fine"),
        (part("fine", "text/plain", "Content-Type: application/pdf"), "fine"),
    ],
)
def test_malformed_encodings_are_decoded_leniently(spark, content, body):
    assert mail.with_body(make_mail_df(spark, [content])).first().body == body


def test_well_formed_but_unusual_headers(spark):
    commented_multipart = b'Content-Type: multipart/mixed (two); boundary="a(b)"\n\n--a(b)\n\ninner\n--a(b)--'
    cases = [
        (part("hi", "text/plain; charset=us-ascii (Plain text)"), "ok", "hi"),
        (part("hi", "text/plain (note)"), "ok", "hi"),
        (
            part("für", 'Text/Plain (a; (nested) charset=x); CHARSET = (b) "UTF-8"'),
            "ok",
            "für",
        ),
        (
            part("aGk=", "text/plain", "Content-Transfer-Encoding: base64 (x)"),
            "ok",
            "hi",
        ),
        (commented_multipart, "ok", "inner"),
        (part(b"\xa1", "text/plain; charset=windows-874"), "ok", "ก"),
        (part(b"\xa4", "text/plain; charset=Latin-9"), "ok", "€"),
        (
            part(b"\xe0", "text/plain; charset=iso-8859-8-i"),
            "ok",
            "\N{HEBREW LETTER ALEF}",
        ),
        (part("hi", "text/plain; charset=punycode"), "undecodable", None),
        (part("hi", "text/plain; charset=unicode_escape"), "undecodable", None),
        (
            part("spa= \r\nrk=20\t\r\nend", "text/plain", QUOTED_PRINTABLE_HEADER),
            "ok",
            "spark \r\nend",
        ),
    ]
    result_df = mail.with_body(
        make_mail_df(spark, [content for content, _, _ in cases])
    )
    assert_rows_equal(result_df.select("content", "status", "body"), cases)


def test_corrupted_messages_do_not_fail_the_job(spark):
    rng, corrupted = random.Random(3), []
    noise = [
        b"\x00",
        b"\xff",
        b"\n",
        b"\r",
        b'"',
        b";",
        b"=",
        b"*=''%",
        b"*0*=",
        b"--",
        b"\\",
    ]
    for content in list(filter(None, MESSAGE_CONTENTS)) * 150:
        for _ in range(3):
            offset = rng.randrange(len(content))
            content = (
                content[:offset]
                + rng.choice(noise)
                + content[offset + rng.randrange(3) :]
            )
        corrupted.append(content)
    statuses = mail.with_body(make_mail_df(spark, corrupted)).select("status").collect()
    assert len(statuses) == len(corrupted)


def test_audit_finds_deeply_nested_text_parts(spark):
    content = part("deep")
    for depth in range(1500):
        content = multipart(content, boundary=f"level{depth}")
    audit_df = mail_audits.audit_lost_text(make_mail_df(spark, [content]))
    assert_rows_equal(
        audit_df.select("n_top", "n_nested", "finding"), [(0, 1, "nested_only")]
    )


def test_placeholder_for_fully_filtered_messages_is_configurable(spark):
    messages = make_mail_df(spark, [part("> old"), part("\n"), part("\f")])
    cleaned_df = mail.clean_messages(messages, CleaningRules(empty_text="null"))
    expected = [("null", True), ("null", True), ("", False)]
    assert_rows_equal(cleaned_df.select("text", "fully_filtered"), expected)


def test_messages_without_a_body_are_quarantined_with_their_content(spark, tmp_path):
    quarantine.extract_bodies(make_mail_df(spark, MESSAGE_CONTENTS), str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/bodies/destination=quarantine")
    expected = [
        (status, content) for content, status, _ in MESSAGES.values() if status != "ok"
    ]
    assert_rows_equal(quarantined_df.select("status", "content"), expected)
