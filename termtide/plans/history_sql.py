"""DuckDB reference queries for ``plans.history``, using a full model rebuild per batch."""

from termtide.plans.shared_sql import bucket, bucket_labels_sql, model_ctes


def _batch_model_ctes(batch_table: str) -> str:
    return model_ctes(f"""
    SELECT b.batch_id AS corpus, doc_id, text, 500 AS window_size
    FROM (SELECT DISTINCT batch_id FROM {batch_table}) b JOIN corpus_docs d ON d.batch_id <= b.batch_id
    """)


MODEL_HISTORY = f"""{_batch_model_ctes("corpus_docs")}
SELECT corpus AS batch_id, bucket, score FROM latest_model
"""

RISING_TERMS = f"""{_batch_model_ctes("corpus_docs")},
steps AS (SELECT corpus, lag(corpus) OVER (ORDER BY corpus) AS earlier FROM docs GROUP BY corpus),
gains AS (
    SELECT m.*, coalesce(p.score, 0) AS previous_score, round(m.score - previous_score, 6) AS gain
    FROM latest_model m JOIN steps USING (corpus)
    LEFT JOIN latest_model p ON p.corpus = earlier AND p.bucket = m.bucket
    WHERE earlier IS NOT NULL)
SELECT corpus AS batch_id,
       row_number() OVER (PARTITION BY corpus ORDER BY gain DESC, bucket)::INT AS rank,
       bucket, term, score, previous_score
FROM gains JOIN {bucket_labels_sql("in_latest")} USING (corpus, bucket)
WHERE gain > 0 QUALIFY rank <= 20
"""

POINT_IN_TIME_TERM_SCORES = f"""{_batch_model_ctes("fetch_runs")},
asked AS (
    SELECT DISTINCT lookup_id, {bucket("term")} AS bucket,
           (SELECT max(batch_id) FROM fetch_runs WHERE finished_at <= asked_at) AS corpus
    FROM term_lookups)
SELECT lookup_id, corpus AS batch_id,
       CASE WHEN corpus IS NOT NULL THEN coalesce(score, 0) END AS score
FROM asked LEFT JOIN latest_model USING (corpus, bucket)
"""
