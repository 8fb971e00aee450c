"""Parse the top-level MIME parts of a raw message into a struct column.

Spark cannot decode quoted-printable or most mail charsets, so this step runs in Python on Arrow
batches. The standard library handles header parameters and encodings. Only multipart boundary
splitting is implemented here, so that attachments are skipped instead of being read line by line.
"""

import binascii
import codecs
import re
from collections.abc import Iterator
from email.headerregistry import BaseHeader, HeaderRegistry
from email.message import Message
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Content types whose payload is decoded as text.
TEXT_TYPES = ("text/plain", "text/html", "text/xml")

# Maps registered charset names that Python does not recognize to the equivalent Python codec.
_CHARSET_ALIASES = {
    "ibm00858": "cp858",
    "iso-10646-ucs-2": "utf-16",
    "iso-8859-6-e": "iso-8859-6",
    "iso-8859-6-i": "iso-8859-6",
    "iso-8859-8-e": "iso-8859-8",
    "iso-8859-8-i": "iso-8859-8",
    "latin-9": "iso-8859-15",
    "windows-31j": "cp932",
    "windows-874": "cp874",
    "windows-936": "gbk",
}
# Python-specific text codecs that are not valid charsets.
_PYTHON_CODECS = (
    "charmap idna punycode raw-unicode-escape unicode-escape utf-8-sig".split()
)

_PART_TYPE = pa.struct(
    {
        "mime_type": pa.string(),
        "charset": pa.string(),
        "transfer_encoding": pa.string(),
        "is_attachment": pa.bool_(),
        "n_nested_plain": pa.int32(),
        "text": pa.string(),
        "decode_error": pa.bool_(),
    }
)
_MESSAGE_TYPE = pa.struct({"is_multipart": pa.bool_(), "parts": pa.list_(_PART_TYPE)})

_HEADER_BLOCK = re.compile(rb"(?:From .*\n)?(?:(?:[!-9;-~]+:|[ \t]).*\n?)*(?:\r?\n)?")
_CONTENT_HEADER = re.compile(rb"(?i)\ncontent-([a-z-]+):(.*(?:\n[ \t].*)*)")
_BOUNDARY_END = re.compile(rb"(--)?[ \t]*\r?(?:\n|\Z)")
_NOT_BASE64 = re.compile(rb"[^A-Za-z0-9+/]")
_LINE_PADDING = re.compile(rb"(?<![ \t])[ \t]+(?=\r?\n)")
_SURROGATE = re.compile(r"[\ud800-\udfff]")


class _Entity(NamedTuple):
    """A message or one of its parts, with the payload still encoded."""

    mime_type: str
    charset: str
    boundary: str
    transfer_encoding: str
    is_attachment: bool
    payload: bytes


def _parse_commented_header(name: str, value: str) -> BaseHeader | None:
    """Run the slow full parser only on headers with comments; return None otherwise or on error."""
    if "(" not in value:
        return None
    try:
        return HeaderRegistry()(name, value)
    except (AttributeError, LookupError, RecursionError, TypeError, ValueError):
        return None


def _parse_content_type(value: str) -> tuple[str, str, str]:
    if (parsed := _parse_commented_header("content-type", value)) is not None:
        boundary = (
            parsed.params.get("boundary", "") if parsed.maintype == "multipart" else ""
        )
        return (
            parsed.content_type,
            parsed.params.get("charset", "").strip().lower(),
            boundary,
        )
    header = Message()
    header["content-type"] = value
    charset = (
        header.get_content_charset("").strip("\"' \t")
        if "charset" in value.lower()
        else ""
    )
    boundary = (
        header.get_boundary("") if header.get_content_maintype() == "multipart" else ""
    )
    return header.get_content_type(), charset, boundary


def _parse_entity(raw: bytes, type_cache: dict[str, tuple[str, str, str]]) -> _Entity:
    start = _HEADER_BLOCK.match(raw).end()
    # Iterate in reverse so the first occurrence of a duplicate header takes precedence.
    headers = {
        name.lower(): value.translate(None, b"\r\n").strip().decode("latin-1")
        for name, value in reversed(_CONTENT_HEADER.findall(b"\n" + raw[:start]))
    }
    content_type = headers.get(b"type", "")
    if content_type not in type_cache:
        type_cache[content_type] = _parse_content_type(content_type)
    encoding = headers.get(b"transfer-encoding", "").strip("\"' \t").lower()
    disposition = headers.get(b"disposition", "").partition(";")[0].strip().lower()
    if (
        parsed := _parse_commented_header("content-transfer-encoding", encoding)
    ) is not None:
        encoding = parsed.cte
    if (
        parsed := _parse_commented_header("content-disposition", disposition)
    ) is not None:
        disposition = parsed.content_disposition
    return _Entity(
        *type_cache[content_type], encoding, disposition == "attachment", raw[start:]
    )


def _split_multipart(entity: _Entity) -> Iterator[bytes]:
    """Yield the raw parts. Without a closing boundary, the last part extends to the end."""
    if not entity.boundary:
        return
    data = b"\n" + entity.payload
    delimiter = b"\n--" + entity.boundary.encode("latin-1", "replace")
    start, delimiter_pos = 0, data.find(delimiter)
    while delimiter_pos >= 0:
        if line_end := _BOUNDARY_END.match(data, delimiter_pos + len(delimiter)):
            if 0 < start <= delimiter_pos:
                yield data[start:delimiter_pos].removesuffix(b"\r")
            if line_end[1]:
                return
            start = line_end.end()
        delimiter_pos = data.find(delimiter, delimiter_pos + 1)
    if start:
        yield data[start:]


def _count_nested_plain(part: _Entity, type_cache: dict) -> int:
    count, stack = 0, list(_split_multipart(part))
    while stack:
        subpart = _parse_entity(stack.pop(), type_cache)
        count += subpart.mime_type == "text/plain"
        stack.extend(_split_multipart(subpart))
    return count


def _decode_payload_bytes(part: _Entity) -> bytes:
    if part.transfer_encoding == "quoted-printable":
        return binascii.a2b_qp(_LINE_PADDING.sub(b"", part.payload))
    if part.transfer_encoding != "base64":
        return part.payload
    try:
        return binascii.a2b_base64(part.payload + b"==")
    except binascii.Error:
        # A truncated payload can end in a single character that does not encode a full byte.
        return binascii.a2b_base64(_NOT_BASE64.sub(b"", part.payload)[:-1] + b"==")


def _decode_payload_text(part: _Entity) -> str | None:
    """The text of a part, invalid bytes replaced; None if its charset is unknown."""
    data = _decode_payload_bytes(part)
    try:
        codec = codecs.lookup(
            _CHARSET_ALIASES.get(part.charset, part.charset) or "us-ascii"
        ).name
        if codec in _PYTHON_CODECS:
            return None
        # Raises for non-text codecs such as "hex", which pass the lookup but are not charsets.
        " ".encode(codec)
        if codec == "utf-16" and not data.startswith(
            (codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)
        ):
            codec = "utf-16-be"
        text = data.decode(codec, "replace")
    except (LookupError, ValueError):
        return None
    # UTF-7 can encode lone surrogates, which are invalid in a string column.
    return text if text.isascii() else _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def _parse_raw_message(
    content: bytes, multipart_text_types: tuple[str, ...], type_cache: dict
) -> tuple:
    message = _parse_entity(content, type_cache)
    is_multipart = message.mime_type.startswith("multipart/")
    if is_multipart:
        parts = [_parse_entity(raw, type_cache) for raw in _split_multipart(message)]
    else:
        parts = [message]
    rows = []
    for part in parts:
        should_decode = part.mime_type in (
            multipart_text_types if is_multipart else TEXT_TYPES
        )
        text = _decode_payload_text(part) if should_decode else None
        n_nested_plain = _count_nested_plain(part, type_cache)
        header_fields = (
            part.mime_type,
            part.charset,
            part.transfer_encoding,
            part.is_attachment,
        )
        rows.append(
            (*header_fields, n_nested_plain, text, should_decode and text is None)
        )
    return is_multipart, rows


def parse_message(
    content: Column, multipart_text_types: tuple[str, ...] = TEXT_TYPES
) -> Column:
    """Parse a raw message into ``struct(is_multipart, parts)``, or null for null content.

    A non-multipart message is returned as a single part. Nested multiparts are traversed only
    to count their ``text/plain`` parts. Within a multipart, only parts whose type is in
    ``multipart_text_types`` are decoded. A missing charset or transfer encoding is an empty string.
    """

    @arrow_udf(from_arrow_type(_MESSAGE_TYPE))
    def parse_messages(contents: pa.Array) -> pa.Array:
        type_cache: dict[str, tuple[str, str, str]] = {}
        dict_encoded = contents.dictionary_encode()
        parsed = [
            _parse_raw_message(raw, multipart_text_types, type_cache)
            for raw in dict_encoded.dictionary.to_pylist()
        ]
        return pa.array(parsed, _MESSAGE_TYPE).take(dict_encoded.indices)

    # Mark as nondeterministic so Spark does not inline the UDF into filters and run it twice.
    return parse_messages.asNondeterministic()(content)
