"""Parse documents from the binary content of plain-text or length-prefixed corpus files."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    element_at,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from termtide.functions.arrays import bind_once

# Maps the first byte of a length prefix to the byte width of the big-endian length that follows.
# A first byte below 0x80 encodes the length directly.
_LENGTH_PREFIX_WIDTHS = {0x8F: 1, 0x8E: 2, 0x8D: 3, 0x8C: 4}

_FRAMES_TYPE = pa.struct(
    {"appends": pa.list_(pa.binary()), "readable_bytes": pa.int64()}
)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def split_lines(text: Column, terminator: str) -> Column:
    """Split text on the ``terminator`` regex. A trailing terminator does not add an empty line."""
    return bind_once(
        split(text, terminator),
        lambda lines: when(
            element_at(lines, -1) == "", F.slice(lines, 1, size(lines) - 1)
        ).otherwise(lines),
    )


def text_file_lines(content: Column) -> Column:
    """Decode a UTF-8 file, strip its byte-order mark and split it on LF, CRLF or CR."""
    return split_lines(
        regexp_replace(decode_utf8(content), r"^\x{FEFF}", ""), r"\r\n?|\n"
    )


def _parse_frames(content: bytes) -> tuple[list[bytes], int]:
    frames, offset = [], 0
    while offset < len(content):
        first_byte = content[offset]
        if first_byte >= 0x80 and first_byte not in _LENGTH_PREFIX_WIDTHS:
            break
        start = offset + 1 + _LENGTH_PREFIX_WIDTHS.get(first_byte, 0)
        length = (
            first_byte
            if first_byte < 0x80
            else int.from_bytes(content[offset + 1 : start], "big")
        )
        if start + length > len(content):
            break
        offset = start + length
        frames.append(content[start:offset])
    return frames, offset


def split_frames(content: Column) -> Column:
    """Parse length-prefixed frames into ``struct(appends, readable_bytes)``.

    Parsing stops at an unknown prefix or a truncated frame. This uses a Python loop because the
    offset of each prefix depends on the previous one.
    """

    @arrow_udf(from_arrow_type(_FRAMES_TYPE))
    def parse_frames(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_frames(raw or b"") for raw in contents.to_pylist()], _FRAMES_TYPE
        )

    # Mark as nondeterministic so Spark does not inline the UDF into filters and run it twice.
    return parse_frames.asNondeterministic()(content)
