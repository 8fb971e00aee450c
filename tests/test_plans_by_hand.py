"""Query tests against hand-computed results for a four-document corpus. All mail is synthetic."""

from math import log

import pytest

from termtide.sources.tables import SCHEMAS
from tests import samples
from tests.samples import at
from tests.support import assert_rows_equal
from tests.test_plans_against_sql import CASES

# Hash buckets for "aan" (which collides with "ac0"), "the", "spark" and "Spark".
AAN = 96334
THE = 114801
SPARK = 586461
CAPITALISED = 393917
NUM_BUCKETS = 1 << 20
# IDF of a bucket that occurs in 1 of 4 documents, 2 of 4 documents, and 1 of an account's 2.
RARE = log(5 / 2)
COMMON = log(5 / 3)
OWN = log(3 / 2)

TEXTS = ["The Spark  spark of", "the", "ac0 aan spark", None]
BODY_LINES = ["Spark, rocks!\f", "> the", "\t<b>", "On Monday Ann wrote:", "Only aan"]
INPUT_TABLES = {
    "corpus_docs": [
        (n, (n + 1) // 2, (n + 1) // 2, None, text) for n, text in enumerate(TEXTS, 1)
    ],
    "mail_accounts": [
        (1, "one@mail.example", None, 1),
        (3, "three@mail.example", None, 0),
    ],
    "mail_bodies": [
        (1, 2, None, "\n".join(BODY_LINES) + "\n\n"),
        (2, 2, None, ""),
        (3, 1, None, "the"),
    ],
    "documents": [(1, "spark\n> the"), (2, ""), (3, "> all")],
    "term_lookups": [
        *[(1, 1, at(1), "spark")] * 2,
        (2, 1, at(2), "Spark"),
        (3, 1, at(2), "the"),
        (4, None, at(0), None),
    ],
    "reader_marks": [
        (1, at(0), True),
        (2, at(0), False),
        (3, at(0), False),
        (4, at(0), None),
    ],
    "fetch_runs": [(1, at(0), at(1)), (2, at(1), at(2))],
}
EXPECTED_MODEL = [(THE, 2 * COMMON), (SPARK, 3 * COMMON), (AAN, 2 * RARE)]
TOTAL_SCORE = 5 * COMMON + 2 * RARE


def expected_lines_without(*indices):
    return [
        (1, [line for n, line in enumerate(BODY_LINES) if n not in indices]),
        (2, []),
        (3, ["the"]),
    ]


EXPECTED = {
    "relevance_model": EXPECTED_MODEL,
    "relevance_model_latest": [
        (*entry, NUM_BUCKETS, 500, 4) for entry in EXPECTED_MODEL
    ],
    "save_model": [
        (*entry, 4, NUM_BUCKETS, 3, 500, "first") for entry in EXPECTED_MODEL
    ],
    "relevance_model_from_bodies": [(SPARK, OWN)],
    "model_stats": [(3, 3, 300 / NUM_BUCKETS, 3 * COMMON, 2 * COMMON, 0.0)],
    "window_size_sweep": [
        (side, size, 4, 3, 300 / NUM_BUCKETS, TOTAL_SCORE, 1.0)
        for side in ("first", "latest")
        for size in (100, 500, 5_000, 50_000, 500_000)
    ],
    "evaluate_relevance": [("first", 1, 2, 0.5), ("latest", 1, 2, 0.5)],
    "account_models": [
        (1, THE, 0.0),
        (1, SPARK, 2 * OWN),
        (2, AAN, 2 * OWN),
        (2, SPARK, OWN),
    ],
    "account_model_stats": [
        (1, 2, 1, 2, 1, 200 / NUM_BUCKETS, 2 * OWN, 0.0, 0.0),
        (2, 2, 2, 2, 2, 200 / NUM_BUCKETS, OWN, 0.0, 0.0),
        (3, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ],
    "top_model_terms": [
        (1, 1, SPARK, "spark", 2 * OWN),
        (2, 1, AAN, "aan", 2 * OWN),
        (2, 2, SPARK, "spark", OWN),
    ],
    "model_drift": [(1, 1, 1, 0, None), (2, 2, 0, 0, 1.0)],
    "similar_accounts": [(1, 1, 2, 5**-0.5), (2, 1, 1, 5**-0.5)],
    "model_history": [
        (1, THE, 0.0),
        (1, SPARK, 2 * OWN),
        *((2, *entry) for entry in EXPECTED_MODEL),
    ],
    "rising_terms": [
        (2, 1, AAN, "aan", 2 * RARE, 0.0),
        (2, 2, THE, "the", 2 * COMMON, 0.0),
        (2, 3, SPARK, "spark", 3 * COMMON, 2 * OWN),
    ],
    "point_in_time_term_scores": [
        (1, 1, 2 * OWN),
        (2, 2, 0.0),
        (3, 2, 2 * COMMON),
        (4, None, None),
    ],
    "term_scores": [
        (1, "spark", SPARK, 3 * COMMON),
        (2, "Spark", CAPITALISED, 0.0),
        (3, "the", THE, 2 * COMMON),
        (4, None, None, 0.0),
    ],
    "account_term_scores": [
        (1, 1, True, 2 * OWN),
        (2, 1, False, 0.0),
        (3, 1, True, 0.0),
        (4, None, False, 0.0),
    ],
    "top_messages_per_account": [(1, 1, 3, 0.0), (2, 1, 1, OWN / 2)],
    "document_keywords": [
        (1, 1, "spark", 2, 2 * COMMON),
        (1, 2, "the", 1, COMMON),
        (2, 1, "the", 1, COMMON),
        (3, 1, "aan", 1, RARE),
        (3, 2, "ac0", 1, RARE),
        (3, 3, "spark", 1, COMMON),
    ],
    "search_corpus": [
        (1, "spark", 1, 1, 2 * OWN),
        (1, "Spark", 1, 1, 2 * OWN),
        (1, "the", 1, 1, 0.0),
        (1, "the", 2, 2, 0.0),
    ],
    "term_dictionary": [
        ("aan", AAN, 1, 1, 3),
        ("ac0", AAN, 1, 1, 3),
        ("spark", SPARK, 3, 2, 1),
        ("the", THE, 2, 2, 1),
    ],
    "frequent_terms": [("aan", 1, 4), ("ac0", 1, 4), ("spark", 2, 4), ("the", 2, 4)],
    "hash_collisions": [(AAN, ["aan", "ac0"], 2, 1, 1, 1)],
    "hash_width_sweep": [
        (num_features, 4, 3, 2, 2, 2)
        for num_features in (1000, 2**16, 2**18, 2**20, 2**24)
    ],
    "unhashed_model": [
        ("aan", AAN, 1, 1, RARE, 2 * RARE),
        ("ac0", AAN, 1, 1, RARE, 2 * RARE),
        ("spark", SPARK, 3, 2, 3 * COMMON, 3 * COMMON),
        ("the", THE, 2, 2, 2 * COMMON, 2 * COMMON),
    ],
    "lookup_audit": [
        ("spark", SPARK, 1, "hit"),
        ("Spark", CAPITALISED, 1, "wrong_case"),
        ("the", THE, 1, "hit"),
    ],
    "lowercase": [
        (1, "the spark  spark of"),
        (2, "the"),
        (3, "ac0 aan spark"),
        (4, None),
    ],
    "tokenize": [
        *enumerate(
            [["The", "Spark", "", "spark", "of"], ["the"], ["ac0", "aan", "spark"], []],
            1,
        )
    ],
    "drop_short_tokens": [
        *enumerate([["The", "Spark", "spark"], ["the"], ["ac0", "aan", "spark"], []], 1)
    ],
    "tokenize_corpus": [
        (1, ["the", "spark", "spark"], 3),
        (2, ["the"], 1),
        (3, ["ac0", "aan", "spark"], 3),
        (4, [], 0),
    ],
    "term_bucket": [
        (1, [THE, SPARK, SPARK]),
        (2, [THE]),
        (3, [AAN, AAN, SPARK]),
        (4, []),
    ],
    "hashed_tf": [
        (1, NUM_BUCKETS, [THE, SPARK], [1.0, 2.0]),
        (2, NUM_BUCKETS, [THE], [1.0]),
        (3, NUM_BUCKETS, [AAN, SPARK], [2.0, 1.0]),
        (4, NUM_BUCKETS, [], []),
    ],
    "fit_idf": [(AAN, 1, 4, RARE), (THE, 2, 4, COMMON), (SPARK, 2, 4, COMMON)],
    "merge_idf_counts": [
        (AAN, 1, 2, 2, 2, 4, RARE),
        (THE, 2, 2, 1, 1, 4, COMMON),
        (SPARK, 2, 3, 1, 2, 4, COMMON),
    ],
    "tfidf": [
        (1, THE, 1, COMMON),
        (1, SPARK, 2, 2 * COMMON),
        (2, THE, 1, COMMON),
        (3, AAN, 2, 2 * RARE),
        (3, SPARK, 1, COMMON),
    ],
    "sparse_vector": [
        (1, NUM_BUCKETS, [THE, SPARK], [COMMON, 2 * COMMON]),
        (2, NUM_BUCKETS, [THE], [COMMON]),
        (3, NUM_BUCKETS, [AAN, SPARK], [2 * RARE, COMMON]),
    ],
    "apply_saved_idf": [
        (1, SPARK, 1, COMMON, False),
        (1, 683438, 1, log(5), True),
        (3, THE, 1, COMMON, False),
    ],
    "first_n_docs": [*enumerate(TEXTS, 1)],
    "latest_n_docs": [*enumerate(TEXTS, 1)],
    "window_documents": [
        (1, 1, 1, True, False),
        (2, 1, 2, False, True),
        (3, 2, 1, True, True),
        (4, 2, 2, True, True),
    ],
    "export_corpus_text": [
        (1, 1, TEXTS[0]),
        (1, 2, "the"),
        (2, 1, TEXTS[2]),
        (2, 2, ""),
    ],
    "clean_bodies": [(1, "Spark  rocks ", 5, 1), (3, "the", 1, 1)],
    "classify_body_lines": [
        *zip(
            [1] * 5,
            range(1, 6),
            BODY_LINES,
            ["kept", "quoted", "markup", *["attribution"] * 2],
        ),
        (3, 1, "the", "kept"),
    ],
    "attribution_rule_audit": [("On", 1, 1, 1, 3), ("Only", 1, 1, 0, 2)],
    "drop_empty_body": [(1, "\n".join(BODY_LINES) + "\n\n"), (3, "the")],
    "split_lines": expected_lines_without(),
    "drop_quoted_lines": expected_lines_without(1),
    "drop_markup_lines": expected_lines_without(2),
    "drop_attribution_lines": expected_lines_without(3, 4),
    "strip_line_end": [
        *zip([1] * 5, range(1, 6), ["Spark, rocks!", *BODY_LINES[1:]]),
        (3, 1, "the"),
    ],
    "join_lines": [(1, "Spark, rocks!"), (2, ""), (3, "the")],
    "scrub_text": [
        (1, "Spark  rocks     the   b  On Monday Ann wrote  Only aan  "),
        (2, ""),
        (3, "the"),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    for name in SCHEMAS:
        samples.write_table(data_dir, name, INPUT_TABLES.get(name, []))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, small_dir, name):
    query, _ = CASES[name]
    assert_rows_equal(query(spark, small_dir), EXPECTED[name])
