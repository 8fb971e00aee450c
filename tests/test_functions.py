"""Example-based and property-based tests for column expressions."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrays_zip, col, inline, lit

from termtide import CleaningRules, ModelSettings
from termtide.functions import file_contents, terms
from termtide.functions.positions import position
from termtide.operators import counting
from termtide.operators.mail import with_clean_text
from tests import plain, samples
from tests.support import assert_rows_equal, make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    """Batch many values into each example, since every example requires a Spark call."""
    return st.lists(strategy, min_size=40, max_size=80)


def evaluate_column(spark, column, values, data_type="string"):
    df = make_df(spark, f"v {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column).collect()]


def cleaned(spark, bodies, rules=CleaningRules()):
    return with_clean_text(
        make_df(spark, "body string", [(body,) for body in bodies]), rules
    )


def test_bodies_are_cleaned_to_one_line(spark):
    expected = samples.BODIES | {None: None}
    assert_rows_equal(cleaned(spark, expected).select("body", "text"), expected.items())


@pytest.mark.parametrize(
    ("prefixes", "text"), [((), "On a   b   c"), (("|", "."), "On a")]
)
def test_dropped_prefixes_are_configurable_and_matched_literally(spark, prefixes, text):
    assert (
        cleaned(spark, ["On a\n| b\n. c"], CleaningRules(prefixes)).first().text == text
    )


@hypothesis_settings
@given(
    batches_of(
        st.lists(st.sampled_from([*"\n\n\r\f\t ><é😀İ", "On", "ab", "Cd1"])).map(
            "".join
        )
    )
)
def test_clean_text_and_body_buckets_match_python_reference(spark, bodies):
    result_df = cleaned(spark, bodies).select("text", terms.body_buckets(col("body")))
    texts = [plain.clean_body(body)[0] for body in bodies]
    expected = [
        (text, [plain.bucket(token) for token in plain.tokens(text)]) for text in texts
    ]
    assert result_df.collect() == expected


@pytest.mark.parametrize(
    ("width", "buckets"),
    [
        (1 << 20, [586461, 0, 105948, 178014, 0, None]),
        (1000, [365, 352, 948, 694, 0, None]),
    ],
)
def test_terms_hash_to_known_buckets(spark, width, buckets):
    words = ["spark", "polygenelubricants", "für", "a😀b", "", None]
    assert evaluate_column(spark, terms.term_bucket(col("v"), width), words) == buckets


@hypothesis_settings
@given(batches_of(st.text()))
def test_constant_hash_matches_column_hash(spark, words):
    hashes = evaluate_column(spark, terms.string_hash(col("v")), words)
    assert hashes == [terms.constant_hash(word) for word in words]


@hypothesis_settings
@given(batches_of(st.lists(st.integers(-3, 3))))
def test_counts_array_elements_per_row(spark, arrays):
    df = make_df(spark, "id int, items array<int>", list(enumerate(arrays)))
    expected = [
        (n, *entry)
        for n, items in enumerate(arrays)
        for entry in Counter(items).items()
    ]
    assert_rows_equal(counting.explode_counts(df, "items", "item"), expected)
    counts_df = counting.with_counts(df, "items")
    assert_rows_equal(
        counts_df.select("id", inline(arrays_zip("items", "counts"))), expected
    )
    totals_df = (
        counting.explode_partial_counts(df, "items", "item")
        .groupBy("id", "item")
        .sum("tf", "df")
    )
    assert_rows_equal(totals_df, [(*entry, 1) for entry in expected])


@hypothesis_settings
@given(
    batches_of(
        st.lists(
            st.sampled_from(b"a\n\r\x80\xa0\xbb\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff")
        )
    )
)
def test_corrupted_file_decoding_matches_python_reference(spark, byte_lists):
    """The input bytes are synthetic and biased towards invalid UTF-8 sequences."""
    contents = [bytes(values) for values in byte_lists]
    actual = evaluate_column(
        spark, file_contents.text_file_lines(col("v")), contents, "binary"
    )
    assert actual == [plain.decode_file_lines(content) for content in contents]


def test_positions_preserve_numeric_sort_order(spark):
    numbers = [None, -(2**63), -17, -1, 0, 9, 10, 2**40, 2**63 - 1]
    positions = evaluate_column(spark, position(col("v"), lit(5)), numbers, "bigint")
    assert positions == sorted(set(positions))


@pytest.mark.parametrize(
    "wrong", [{"window_size": 0}, {"num_features": 2**31}, {"window_side": "middle"}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ModelSettings(**wrong)
