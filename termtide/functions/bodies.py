"""Select the text body from the MIME parts returned by ``mime.parse_message``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    length,
    lit,
    size,
    try_element_at,
    when,
)

from termtide.functions.mime import TEXT_TYPES


def body_candidates(message: Column) -> Column:
    """Return a multipart's top-level ``text/plain`` parts, or a single-part message if it is text."""
    return F.filter(
        message["parts"],
        lambda part: when(
            message["is_multipart"], part["mime_type"] == "text/plain"
        ).otherwise(part["mime_type"].isin(*TEXT_TYPES)),
    )


def last_candidate_text(candidates: Column) -> Column:
    """Return the last candidate's text as the body, even if that part is an attachment."""
    return try_element_at(candidates, lit(-1))["text"]


def body_status(content: Column, candidates: Column) -> Column:
    """``ok``, or why a message has no body. One unknown charset among the candidates spoils it."""
    return (
        when(content.isNull() | (length(content) == 0), "no_content")
        .when(size(candidates) == 0, "no_text_part")
        .when(array_contains(candidates["decode_error"], True), "undecodable")
        .when(last_candidate_text(candidates) == "", "empty")
        .otherwise("ok")
    )
