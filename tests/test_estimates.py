"""Tests that approximate distinct counts and quantiles stay within their error bounds."""

from collections import defaultdict
from statistics import fmean

from termtide.plans import scoring, vocabulary
from tests import plain


def test_vocabulary_growth(spark, data_dir):
    documents = plain.corpus(data_dir)
    rows = vocabulary.approx_vocabulary_growth(spark, data_dir).collect()
    assert sorted(row.batch_id for row in rows) == sorted(
        {doc["batch_id"] for doc in documents}
    )
    for row in rows:
        texts = [doc["text"] for doc in documents if doc["batch_id"] <= row.batch_id]
        terms = {token for text in texts for token in plain.tokens(text)}
        buckets = set(map(plain.bucket, terms))
        assert row.n_docs == len(texts)
        assert abs(row.approx_terms - len(terms)) <= 0.05 * len(terms)
        assert abs(row.approx_buckets - len(buckets)) <= 0.05 * len(buckets)


def test_relevance_quantiles(spark, data_dir):
    documents = plain.corpus(data_dir)
    scores_by_account = defaultdict(list)
    model = plain.model(plain.texts(documents))
    for doc in documents:
        token_scores = [
            model.get(plain.bucket(token), 0.0) for token in plain.tokens(doc["text"])
        ]
        scores_by_account[doc["account_id"]].append(fmean(token_scores or [0.0]))
    rows = scoring.relevance_quantiles(spark, data_dir).collect()
    keys = [
        (account_id, pct)
        for account_id in sorted(scores_by_account)
        for pct in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in rows) == keys
    for account_id, pct, n_docs, threshold in rows:
        doc_scores = scores_by_account[account_id]
        assert n_docs == len(doc_scores)
        assert (
            100 * fmean(score <= threshold + 1e-9 for score in doc_scores) >= pct - 0.5
        )
        assert (
            100 * fmean(score < threshold - 1e-9 for score in doc_scores) <= pct + 0.5
        )
