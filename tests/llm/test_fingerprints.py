"""Test Order MinHash against a brute-force reference and check its sensitivity to edits."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, xxhash64

from termtide.llm.fingerprints import (
    OrderMinHash,
    as_hex,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, prose
from tests.support import make_df, get_physical_plan, collect_rows


def compute_similarities(spark, text, other_texts, sketch=OrderMinHash(n_hashes=512)):
    pairs_df = make_df(
        spark, "a string, b string", [(text, other) for other in other_texts]
    )
    hashed_df = pairs_df.select(
        *(fingerprint(col(name), sketch).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in hashed_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def test_every_row_is_fingerprinted_and_equal_texts_match(corpus):
    rows, docs_df = corpus
    actual = collect_rows(docs_df.select("text", as_hex(fingerprint(col("text")))))
    digest_by_words = {}
    for text, hex_digest in actual:
        assert re.fullmatch("[0-9a-f]{1024}", hex_digest)
        assert (
            digest_by_words.setdefault(tuple((text or "").split()), hex_digest)
            == hex_digest
        )
    assert len(set(digest_by_words.values())) >= 0.98 * len(digest_by_words)
    assert len(collect_rows(fingerprint_documents(docs_df))) == len(rows)


@pytest.mark.parametrize("n_words", [2, 3, 17, 300])
def test_fingerprints_match_full_sort_per_permutation(spark, n_words):
    words = random.Random(n_words).choices("abcd", k=n_words)
    kmers_df = make_df(
        spark, "at int, a string, b string", [*zip(range(300), words, words[1:])]
    )
    occurrence = row_number().over(Window.partitionBy("a", "b").orderBy("at"))
    occurrence_hash = xxhash64(shiftright(xxhash64("a", "b"), 30), occurrence)
    entries = collect_rows(kmers_df.select("at", xxhash64("a", "b"), occurrence_hash))
    sketch_rows = []
    for permutation in range(8):
        smallest = sorted(
            entries, key=lambda e: (e[2] + 2**63 - permutation * 2**61) % 2**64
        )[:3]
        sketch_rows.append(([kmer for _, kmer, _ in sorted(smallest)],))
    expected = collect_rows(
        make_df(spark, "kmers array<bigint>", sketch_rows).select(F.hash("kmers"))
    )
    actual_df = fingerprint_documents(
        documents(spark, [(1, " ".join(words))]), OrderMinHash(2, 3, 8)
    )
    assert actual_df.first().fingerprint == [row[0] for row in expected]


def test_similarity_decreases_with_more_edits(spark):
    words = prose(1, 2000).split()
    replacements = prose(2, 2000).split()
    edited_texts = [
        " ".join(
            old if n % edit_interval else new
            for n, (old, new) in enumerate(zip(words, replacements), 1)
        )
        for edit_interval in (5000, 100, 20, 6, 1)
    ]
    similarities = compute_similarities(spark, " ".join(words), edited_texts)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_depends_on_kmer_order_and_frequency(spark):
    first, second = prose(1, 1000), prose(2, 1000)
    text = f"{first} {second}"
    swapped, doubled = compute_similarities(
        spark, text, [f"{second} {first}", f"{text} {text}"]
    )
    assert swapped == pytest.approx(0.5, abs=0.1)
    assert doubled == pytest.approx(0.25, abs=0.1)


def test_plan_has_no_python_udf_or_shuffle(spark):
    large_df = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(fingerprint_documents(large_df))
    )
