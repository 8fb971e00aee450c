"""DuckDB reference SQL for ``plans.weights``."""

from termtide.plans.shared_sql import (
    BODY_TOKENS,
    NUM_FEATURES,
    bucket,
    lower,
    tokens,
    model_ctes,
)

LOWERCASE = f"SELECT doc_id, {lower('text')} AS text FROM corpus_docs"

TOKENIZE = (
    "SELECT doc_id, coalesce(string_split(text, ' '), []) AS words FROM corpus_docs"
)

DROP_SHORT_TOKENS = """
SELECT doc_id, coalesce(regexp_extract_all(text, '[^ ]{3,}'), []) AS words FROM corpus_docs
"""

TOKENIZE_CORPUS = f"""
SELECT doc_id, coalesce({tokens("text")}, []) AS tokens, len(tokens) AS n_tokens FROM corpus_docs
"""

TERM_BUCKET = f"SELECT doc_id, [{bucket('t')} FOR t IN tokens] AS buckets FROM ({TOKENIZE_CORPUS})"

HASHED_TF = f"""{model_ctes()}
SELECT doc_id, {NUM_FEATURES} AS vec_size,
       coalesce(list(bucket ORDER BY bucket) FILTER (tf > 0), []) AS vec_indices,
       coalesce(list(tf::DOUBLE ORDER BY bucket) FILTER (tf > 0), []) AS vec_values
FROM corpus_docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id
"""

FIT_IDF = f"{model_ctes()} SELECT bucket, df, n_docs, idf FROM idf"

MERGE_IDF_COUNTS = f"""{model_ctes()}
SELECT bucket, df, count(*) AS n_tokens, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, n_docs, idf
FROM tokens JOIN idf USING (bucket, n_docs) JOIN corpus_docs USING (doc_id) GROUP BY ALL
"""

TFIDF = f"{model_ctes()} SELECT doc_id, bucket, tf, tfidf FROM weights"

SPARSE_VECTOR = f"""{model_ctes()}
SELECT doc_id, {NUM_FEATURES} AS vec_size, list(bucket ORDER BY bucket) AS vec_indices,
       list(tfidf ORDER BY bucket) AS vec_values
FROM weights GROUP BY doc_id
"""

APPLY_SAVED_IDF = f"""{model_ctes()}
SELECT body_id, bucket, count(*) AS tf,
       count(*) * ln(((SELECT count(*) FROM docs) + 1) / (coalesce(df, 0) + 1)) AS tfidf,
       df IS NULL AS unseen
FROM ({BODY_TOKENS}) LEFT JOIN idf USING (bucket) GROUP BY body_id, bucket, df
"""
