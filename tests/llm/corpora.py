"""Small test corpora covering edge cases. All texts are synthetic."""

import random
import zlib

import numpy as np
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import make_df

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

_FRAGMENTS = [*" \n\t\r.,'!<|>ae19é中😀İΣ\x00\x85\xa0́ 　", "  ", "the", "'s", "<s>"]
edge_case_texts = st.one_of(
    st.text(),
    st.lists(st.sampled_from([*_FRAGMENTS, "<|endoftext|>"]), max_size=60).map("".join),
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "ids key chunk row count n root piece start length pool copy digest score rank kept good"
    " language n_tokens n_chars fingerprint component_id partition key_0 _block _salt"
).split()


def prose(seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo")):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = prose("long", 40_000)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, LONG_TEXT[:50_000]),
    (-(2**63), None),
    (-1, ""),
    (0, " \t\n "),
    (1, "twice the same row"),
    (1, "twice the same row"),
    (2, "one id"),
    (2, "with two texts"),
    (3, "  Ünï çode\r\n中文 😀 <s> <|endoftext|> it's  12,345\x00 "),
    (4, LONG_TEXT),
    (4, LONG_TEXT),
    (5, "a" * 3_000 + " " * 300 + "b"),
    (2**63 - 1, "last"),
]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))
