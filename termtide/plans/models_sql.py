"""DuckDB reference SQL for the ``plans.models`` queries that need no byte decoding."""

from termtide.plans.shared_sql import (
    MODEL_METRICS,
    NUM_FEATURES,
    cleaned_body_sql,
    model_ctes,
)

_CLEANED_DOCUMENTS = f"""
    SELECT 0 AS corpus, doc_id, {cleaned_body_sql("text")} AS text, 500 AS window_size
    FROM documents WHERE documents.text != ''"""

RELEVANCE_MODEL = f"{model_ctes()} SELECT bucket, score FROM first_model"

SAVE_MODEL = f"""{model_ctes()}
SELECT bucket, score, (SELECT count(*) FROM docs) AS n_docs, {NUM_FEATURES} AS num_features,
       3 AS min_token_length, 500 AS window_size, 'first' AS window_side
FROM first_model
"""

RELEVANCE_MODEL_LATEST = f"""{model_ctes()}
SELECT bucket, score, {NUM_FEATURES} AS num_features, 500 AS window_size,
       (SELECT count(*) FROM docs) AS n_docs
FROM latest_model
"""

RELEVANCE_MODEL_FROM_BODIES = f"""{model_ctes(_CLEANED_DOCUMENTS)}
SELECT bucket, score FROM first_model
"""

MODEL_STATS = f"{model_ctes()} SELECT {MODEL_METRICS} FROM first_model"

WINDOW_SIZE_SWEEP = f"""{model_ctes()},
windows AS (
    SELECT window_side, unnest([100, 500, 5000, 50000, 500000]) AS window_size
    FROM (SELECT unnest(['first', 'latest']) AS window_side)),
whole AS (SELECT bucket, sum(tfidf) AS whole_score FROM weights GROUP BY bucket),
scores AS (
    SELECT window_side, w.window_size, bucket, sum(tfidf) AS score
    FROM weights JOIN docs USING (doc_id)
    JOIN windows w
      ON w.window_size >= CASE window_side WHEN 'first' THEN line_no ELSE n_docs + 1 - line_no END
    GROUP BY ALL)
SELECT window_side, window_size,
       least(window_size, (SELECT count(*) FROM docs)) AS n_window,
       count(bucket) AS n_entries,
       100 * count(bucket) / {NUM_FEATURES} AS density_pct,
       coalesce(sum(score), 0) AS total_score,
       sum(score * whole_score)
           / nullif(sqrt(sum(score ** 2) * (SELECT sum(whole_score ** 2) FROM whole)), 0) AS cosine
FROM windows LEFT JOIN scores USING (window_side, window_size) LEFT JOIN whole USING (bucket)
GROUP BY window_side, window_size
"""


def _ranking_auc_sql(side: str) -> str:
    return f"""(
    WITH judged AS (
        SELECT relevant, round(avg(coalesce(score, 0)), 6) AS relevance
        FROM docs JOIN reader_marks USING (doc_id)
        LEFT JOIN tokens USING (doc_id) LEFT JOIN {side}_model USING (bucket)
        GROUP BY doc_id, relevant)
    SELECT '{side}' AS window_side,
           count(*) FILTER (relevant) AS n_relevant,
           count(*) FILTER (NOT relevant) AS n_other,
           (SELECT avg((sign(t.relevance - f.relevance) + 1) / 2)
            FROM judged t JOIN judged f ON t.relevant > f.relevant) AS auc
    FROM judged)"""


EVALUATE_RELEVANCE = f"""{model_ctes()}
SELECT * FROM {_ranking_auc_sql("first")} UNION ALL SELECT * FROM {_ranking_auc_sql("latest")}
"""
