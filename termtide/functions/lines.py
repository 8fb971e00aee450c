"""Clean a mail body and flatten it into a single corpus line."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    left,
    length,
    lit,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

from termtide.settings import DEFAULT_RULES, LINE_PREFIXES, CleaningRules

# Spaces and control characters count as indentation; a no-break space does not.
WHITESPACE_PATTERN = r"[\x00-\x20]*"


def split_lines(body: Column) -> Column:
    """Split a body on LF, dropping trailing empty lines. A null body yields an empty array."""
    trimmed = rtrim(body, lit("\n"))
    return when(trimmed != "", split(trimmed, "\n")).otherwise(array())


def starts_with_any(line: Column, prefixes: Sequence[str]) -> Column:
    """Check whether a line starts with any prefix (case-sensitive), ignoring indentation."""
    if not prefixes:
        return lit(False)
    return line.rlike(f"^{WHITESPACE_PATTERN}(?:{'|'.join(map(re.escape, prefixes))})")


def classify_line(line: Column) -> Column:
    """Return the matching drop rule (``quoted``, ``markup``, ``attribution``), or ``kept``."""
    cases = [
        when(starts_with_any(line, [p]), label) for label, p in LINE_PREFIXES.items()
    ]
    return coalesce(*cases, lit("kept"))


def drop_lines(lines: Column, prefixes: Sequence[str]) -> Column:
    """Drop lines that start with any of the prefixes."""
    return F.filter(lines, lambda line: ~starts_with_any(line, prefixes))


def kept_lines(body: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Extract the sender's own lines by dropping those that match ``rules.drop_prefixes``."""
    return drop_lines(split_lines(body), rules.drop_prefixes)


def strip_line_end(line: Column) -> Column:
    """Strip a single trailing form feed, if present."""
    return when(line.endswith("\f"), left(line, length(line) - 1)).otherwise(line)


def join_lines(lines: Column) -> Column:
    """Join lines into a single space-separated string."""
    return array_join(transform(lines, strip_line_end), " ")


def replace_non_alphanumeric(text: Column) -> Column:
    """Replace each character that is not an ASCII letter or digit with a space."""
    return regexp_replace(text, "[^a-zA-Z0-9 ]", " ")
