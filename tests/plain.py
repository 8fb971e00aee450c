"""Brute-force Python reference implementations used to verify the Spark jobs.

Messages are parsed with the standard library's full email parser rather than termtide's own.
"""

import email
import math
import re
from collections import Counter
from email.errors import CloseBoundaryNotFoundDefect
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

NUM_FEATURES = 1 << 20
FOLDER = "Inbox/test"
TEXT_TYPES = ("text/plain", "text/html", "text/xml")


def table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


@cache
def bucket(term, width=NUM_FEATURES):
    data, hash_code = term.encode("utf-16-le"), 0
    for low, high in zip(data[::2], data[1::2]):
        hash_code = hash_code * 31 + high * 256 + low & 0xFFFFFFFF
    return ((hash_code + 2**31) % 2**32 - 2**31) % width


def tokens(text):
    return [word for word in (text or "").lower().split(" ") if len(word) >= 3]


@cache
def counts(text, width=NUM_FEATURES):
    return Counter(bucket(token, width) for token in tokens(text))


def idf(texts, width=NUM_FEATURES):
    doc_freqs = Counter(
        bucket_id for text in texts for bucket_id in counts(text, width)
    )
    return {
        bucket_id: math.log((len(texts) + 1) / (freq + 1))
        for bucket_id, freq in doc_freqs.items()
    }


def model(texts, window_size=500, latest=False, width=NUM_FEATURES):
    idf_weights, scores = idf(texts, width), {}
    for text in texts[-window_size:] if latest else texts[:window_size]:
        for bucket_id, tf in counts(text, width).items():
            scores[bucket_id] = scores.get(bucket_id, 0.0) + tf * idf_weights[bucket_id]
    return scores


def parse_message(content):
    message = email.message_from_bytes(content)
    if any(
        isinstance(defect, CloseBoundaryNotFoundDefect) for defect in message.defects
    ):
        # Append the missing closing boundary, or the parser treats the final newline as part of it.
        return email.message_from_bytes(
            content + f"\r\n--{message.get_boundary()}--".encode()
        )
    return message


def is_multipart(message):
    return message.get_content_maintype() == "multipart"


def parts(message):
    if not is_multipart(message):
        return [message]
    return message.get_payload() if message.is_multipart() else []


def decode_part(part):
    """Return a MIME part's decoded text (or None) and whether its charset is unknown."""
    if part.get_content_type() not in TEXT_TYPES:
        return None, False
    charset = part.get_content_charset() or "ascii"
    try:
        "x".encode(charset)
    except LookupError:
        return None, True
    return part.get_payload(decode=True).decode(charset, "replace"), False


@cache
def body(content):
    """Return the extraction status and body text of a raw message."""
    if not content:
        return "no_content", None
    message = parse_message(content)
    types = ("text/plain",) if is_multipart(message) else TEXT_TYPES
    decoded = [
        decode_part(part) for part in parts(message) if part.get_content_type() in types
    ]
    if not decoded:
        return "no_text_part", None
    if any(failed for _, failed in decoded):
        return "undecodable", None
    return ("ok", decoded[-1][0]) if decoded[-1][0] else ("empty", None)


def clean_body(text):
    """Return the body as one cleaned corpus line, and whether all its lines were filtered out."""
    text = text.rstrip("\n")
    lines = (
        re.findall(r"(?m)^(?![\x00-\x09\x0b-\x20]*(?:>|<|On))(.*?)\f?$", text)
        if text
        else []
    )
    return (
        "".join(c if c.isascii() and c.isalnum() else " " for c in " ".join(lines)),
        not lines,
    )


def clean_messages(messages):
    """Return messages that have a body, in corpus order, adding ``text`` and ``fully_filtered``."""
    cleaned = []
    for row in messages:
        status, text = body(row["content"])
        if status == "ok":
            cleaned.append(
                row | dict(zip(("text", "fully_filtered"), clean_body(text)))
            )

    def sort_key(row):
        seconds = row["received_at"].timestamp() if row["received_at"] else -math.inf
        return row["batch_id"], seconds, row["msg_id"]

    return sorted(cleaned, key=sort_key)


def read_folder_mail(data_dir):
    return [row for row in table(data_dir, "mail_messages") if row["folder"] == FOLDER]


def corpus(data_dir):
    return sorted(table(data_dir, "corpus_docs"), key=lambda row: row["doc_id"])


def texts(rows):
    return [row["text"] for row in rows]


def deduplicate_messages(messages):
    first_by_id = {}
    for row in messages:
        first_by_id.setdefault(row["msg_id"], row)
    return list(first_by_id.values())


def decode_file_lines(content):
    lines = content.removeprefix(b"\xef\xbb\xbf").splitlines()
    return [line.decode(errors="replace") for line in lines]
