"""DuckDB reference SQL for the ``plans.scoring`` queries that need no raw mail decoding."""

from termtide.plans.shared_sql import (
    ACCOUNT_CORPORA,
    BODY_TOKENS,
    bucket,
    token_occurrences_sql,
    model_ctes,
)

_LOOKUPS = f"""(
    SELECT DISTINCT lookup_id, account_id AS corpus, term, {bucket("term")} AS bucket
    FROM term_lookups)"""
_SEARCHES = "(SELECT DISTINCT account_id AS corpus, term AS phrase, term AS text FROM term_lookups)"

TERM_SCORES = f"""{model_ctes()}
SELECT lookup_id, term, bucket, coalesce(score, 0) AS score
FROM {_LOOKUPS} LEFT JOIN first_model USING (bucket)
"""

ACCOUNT_TERM_SCORES = f"""{model_ctes(ACCOUNT_CORPORA)}
SELECT lookup_id, corpus AS account_id, m.score IS NOT NULL AS in_model,
       coalesce(m.score, 0) AS score
FROM {_LOOKUPS} LEFT JOIN first_model m USING (corpus, bucket)
"""

TOP_MESSAGES_PER_ACCOUNT = f"""{model_ctes(ACCOUNT_CORPORA)},
scored AS (
    SELECT account_id, body_id, avg(coalesce(score, 0)) AS score
    FROM ({BODY_TOKENS}) t LEFT JOIN latest_model m ON corpus = account_id AND m.bucket = t.bucket
    GROUP BY ALL)
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY round(score, 6) DESC, body_id)::INT AS rank,
       body_id, score
FROM scored QUALIFY rank <= 10
"""

DOCUMENT_KEYWORDS = f"""{model_ctes()},
terms AS (
    SELECT doc_id, term, count(*) AS tf, count(*) * idf AS weight
    FROM tokens JOIN idf USING (bucket) GROUP BY doc_id, term, idf)
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term)::INT AS rank,
       term, tf, weight
FROM terms QUALIFY rank <= 5
"""

SEARCH_CORPUS = f"""{model_ctes(ACCOUNT_CORPORA)},
wanted AS (
    SELECT corpus, phrase, bucket, count(*) OVER (PARTITION BY corpus, phrase) AS n_buckets
    FROM ({token_occurrences_sql(_SEARCHES)}) GROUP BY corpus, phrase, bucket),
matches AS (
    SELECT corpus, phrase, doc_id, sum(tfidf) AS score
    FROM wanted JOIN weights USING (corpus, bucket)
    GROUP BY corpus, phrase, doc_id, n_buckets HAVING count(*) = n_buckets)
SELECT corpus AS account_id, phrase AS term,
       row_number() OVER (
           PARTITION BY corpus, phrase ORDER BY round(score, 6) DESC, doc_id)::INT AS rank,
       doc_id, score
FROM matches QUALIFY rank <= 10
"""
