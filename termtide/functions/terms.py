"""Tokenization and feature hashing."""

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collate,
    java_method,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    split,
    transform,
    when,
)

from termtide.functions.lines import kept_lines
from termtide.settings import DEFAULT_MODEL, DEFAULT_RULES, CleaningRules, ModelSettings


def lowercase(text: Column) -> Column:
    """Lowercase text using full Unicode case mapping, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def split_words(text: Column) -> Column:
    """Split text on spaces, keeping empty strings. Null text yields an empty array."""
    return coalesce(split(text, " "), array())


def drop_short(words: Column, min_length: int) -> Column:
    """Drop words shorter than ``min_length`` code points."""
    return F.filter(words, lambda word: length(word) >= min_length)


def tokens(text: Column, settings: ModelSettings = DEFAULT_MODEL) -> Column:
    """Tokenize a corpus document, preserving order and duplicates.

    Combines ``lowercase``, ``split_words`` and ``drop_short`` into one expression that supports
    Spark codegen.
    """
    token_pattern = lit(f"[^ ]{{{settings.min_token_length},}}")
    return coalesce(regexp_extract_all(lowercase(text), token_pattern, 0), array())


def ascii_words(text: Column, min_length: int) -> Column:
    """Extract the words that cleaning retains: ASCII alphanumeric runs of at least ``min_length``."""
    return regexp_extract_all(text, lit(f"[a-zA-Z0-9]{{{min_length},}}"), 0)


def string_hash(term: Column) -> Column:
    """Compute Java's ``hashCode`` of a non-null string: ``31 * h + unit`` over UTF-16 code units.

    Calling the JVM is twice as fast as folding over the characters in SQL. Spark treats such
    calls as nondeterministic, so select the result before joining or aggregating on it.
    """
    return java_method(lit("java.util.Objects"), lit("hashCode"), term).cast("int")


def constant_hash(term: str) -> int:
    """Compute ``string_hash`` in Python for a term that is known when the plan is built."""
    hash_code = 0
    for (code_unit,) in struct.iter_unpack(">H", term.encode("utf-16-be")):
        hash_code = (31 * hash_code + code_unit) % 2**32
    return hash_code - 2**32 if hash_code >= 2**31 else hash_code


def term_bucket(term: Column, num_features: int) -> Column:
    """Hash a term to its bucket without normalizing it. A null term yields null."""
    return when(term.isNotNull(), pmod(string_hash(term), lit(num_features)))


def hash_terms(terms: Column, num_features: int) -> Column:
    """Hash each term in an array to its bucket."""
    return transform(terms, lambda term: pmod(string_hash(term), lit(num_features)))


def text_buckets(text: Column, settings: ModelSettings = DEFAULT_MODEL) -> Column:
    """Tokenize a corpus document and hash each token to its bucket."""
    return hash_terms(tokens(text, settings), settings.num_features)


def body_buckets(
    body: Column,
    settings: ModelSettings = DEFAULT_MODEL,
    rules: CleaningRules = DEFAULT_RULES,
) -> Column:
    """Return ``text_buckets`` of the cleaned body at half the cost of building the cleaned line."""
    words = ascii_words(
        array_join(kept_lines(body, rules), " "), settings.min_token_length
    )
    return hash_terms(transform(words, lower), settings.num_features)
