"""DuckDB reference SQL that computes exact results for ``plans.vocabulary``."""

from termtide.plans.shared_sql import bucket, lower, model_ctes

_TERM_CTES = f"""{model_ctes()},
terms AS (
    SELECT term, bucket, count(*) AS n_tokens, count(*) FILTER (in_first) AS window_tf,
           count(DISTINCT doc_id) AS term_df, min(doc_id) AS first_doc_id, n_docs
    FROM tokens GROUP BY ALL)
"""

TERM_DICTIONARY = f"""{_TERM_CTES}
SELECT term, bucket, n_tokens, term_df AS n_docs, first_doc_id FROM terms
"""

FREQUENT_TERMS = f"""{_TERM_CTES}
SELECT term, term_df AS approx_docs, n_docs FROM terms WHERE term_df >= 0.01 * n_docs
"""

HASH_COLLISIONS = f"""{_TERM_CTES},
holders AS (
    SELECT bucket, count(*) AS df, count(*) FILTER (n > 1) AS n_mixed_docs
    FROM (SELECT bucket, count(DISTINCT term) AS n FROM tokens GROUP BY bucket, doc_id)
    GROUP BY bucket)
SELECT bucket, list(term ORDER BY term) AS terms, count(*) AS n_terms, df,
       max(term_df) AS max_term_df, n_mixed_docs
FROM terms JOIN holders USING (bucket) GROUP BY ALL HAVING n_terms > 1
"""

HASH_WIDTH_SWEEP = f"""{_TERM_CTES},
widths AS (SELECT [1000, 65536, 262144, 1048576, 16777216] AS widths),
buckets AS (
    SELECT num_features, count(*) AS n, sum(n_tokens) AS n_tokens
    FROM (SELECT *, unnest((SELECT widths FROM widths)) AS num_features FROM terms)
    GROUP BY num_features, {bucket("term", "num_features")})
SELECT num_features, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS n_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_colliding_terms,
       coalesce(sum(n_tokens) FILTER (n > 1), 0)::BIGINT AS n_colliding_tokens,
       coalesce(max(n), 0) AS max_terms
FROM (SELECT unnest(widths) AS num_features FROM widths) LEFT JOIN buckets USING (num_features)
GROUP BY num_features
"""

UNHASHED_MODEL = f"""{_TERM_CTES}
SELECT term, bucket, window_tf, term_df, window_tf * ln((n_docs + 1) / (term_df + 1)) AS score,
       first_model.score AS hashed_score
FROM terms JOIN first_model USING (bucket) WHERE window_tf > 0
"""

LOOKUP_AUDIT = f"""{_TERM_CTES},
asked AS (
    SELECT term, {bucket("term")} AS bucket, count(DISTINCT lookup_id) AS n_lookups,
           {lower("term")} AS lowered
    FROM term_lookups WHERE term IS NOT NULL GROUP BY term)
SELECT term, bucket, n_lookups,
       CASE WHEN term IN (SELECT term FROM terms WHERE window_tf > 0) THEN 'hit'
            WHEN bucket IN (SELECT bucket FROM terms WHERE window_tf > 0) THEN 'collision'
            WHEN lowered IN (SELECT term FROM terms WHERE window_tf > 0) THEN 'wrong_case'
            WHEN lowered IN (SELECT term FROM terms) THEN 'outside_window'
            ELSE 'unknown' END AS outcome
FROM asked
"""
