"""DuckDB reference queries for ``plans.accounts``."""

from termtide.plans.shared_sql import (
    ACCOUNT_CORPORA,
    MODEL_METRICS,
    bucket_labels_sql,
    model_ctes,
)

_MODEL_CTES = model_ctes(ACCOUNT_CORPORA)

ACCOUNT_MODELS = (
    f"{_MODEL_CTES} SELECT corpus AS account_id, bucket, score FROM first_model"
)

ACCOUNT_MODEL_STATS = f"""{_MODEL_CTES},
sizes AS (
    SELECT corpus, count(doc_id) AS n_docs, count(*) FILTER (in_first) AS n_window
    FROM docs FULL JOIN (SELECT account_id AS corpus FROM mail_accounts) USING (corpus)
    GROUP BY corpus)
SELECT corpus AS account_id, n_docs, n_window, {MODEL_METRICS}
FROM sizes LEFT JOIN first_model USING (corpus) GROUP BY ALL
"""

TOP_MODEL_TERMS = f"""{_MODEL_CTES}
SELECT corpus AS account_id,
       row_number() OVER (PARTITION BY corpus ORDER BY round(score, 6) DESC, bucket)::INT AS rank,
       bucket, term, score
FROM first_model JOIN {bucket_labels_sql("in_first")} USING (corpus, bucket)
WHERE score > 0 QUALIFY rank <= 20
"""

MODEL_DRIFT = f"""{_MODEL_CTES},
paired AS (
    SELECT corpus, f.score AS a, l.score AS b
    FROM first_model f FULL JOIN latest_model l USING (corpus, bucket))
SELECT corpus AS account_id, count(a * b) AS n_shared, count(a) - n_shared AS n_first_only,
       count(b) - n_shared AS n_latest_only,
       coalesce(sum(a * b), 0) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS cosine
FROM (SELECT DISTINCT corpus FROM docs) LEFT JOIN paired USING (corpus) GROUP BY corpus
"""

SIMILAR_ACCOUNTS = f"""{_MODEL_CTES},
units AS (
    SELECT corpus, bucket, score / sqrt(sum(score ** 2) OVER (PARTITION BY corpus)) AS weight
    FROM first_model WHERE score > 0),
cosines AS (
    SELECT a.corpus AS account_id, b.corpus AS other_account_id, sum(a.weight * b.weight) AS cosine
    FROM units a JOIN units b ON a.bucket = b.bucket AND a.corpus != b.corpus GROUP BY ALL)
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY round(cosine, 6) DESC, other_account_id)::INT AS rank,
       other_account_id, cosine
FROM cosines QUALIFY rank <= 5
"""
