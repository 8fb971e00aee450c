"""Shared fragments of the DuckDB reference SQL, favoring clarity and correctness over speed."""

NUM_FEATURES = 1048576
CORPUS = "SELECT 0 AS corpus, doc_id, text, 500 AS window_size FROM corpus_docs"
ACCOUNT_CORPORA = """
    SELECT account_id AS corpus, doc_id, text,
           CASE WHEN window_size >= 1 THEN window_size ELSE 500 END AS window_size
    FROM corpus_docs LEFT JOIN mail_accounts USING (account_id)"""
MODEL_METRICS = f"""
    count(bucket) AS n_entries,
    count(*) FILTER (score > 0) AS n_nonzero,
    100 * count(bucket) / {NUM_FEATURES} AS density_pct,
    coalesce(max(score) FILTER (bucket = 586461), 0) AS score_spark,
    coalesce(max(score) FILTER (bucket = 114801), 0) AS score_the,
    coalesce(max(score) FILTER (bucket = 216336), 0) AS score_absent"""


def lower(text: str) -> str:
    """Return SQL to lowercase text, adding two Unicode rules DuckDB lacks: dotted I, final sigma."""
    sigma = rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def tokens(text: str) -> str:
    """Return SQL to tokenize a corpus document."""
    return f"[w FOR w IN string_split({lower(text)}, ' ') IF length(w) >= 3]"


def lines(body: str) -> str:
    """Return SQL to split a body into lines, dropping trailing empty lines."""
    return f"coalesce(string_split(nullif(rtrim({body}, chr(10)), ''), chr(10)), [])"


def kept_lines(body: str, prefixes: str = ">|<|On") -> str:
    """Return SQL to filter out body lines that start with any of the prefixes."""
    return rf"[l FOR l IN {lines(body)} IF NOT regexp_matches(l, '^[\x00-\x20]*({prefixes})')]"


def cleaned_body_sql(body: str) -> str:
    """Return SQL for text that has the same tokens as the cleaned body."""
    return f"regexp_replace(array_to_string({kept_lines(body)}, ' '), '[^a-zA-Z0-9]', ' ', 'g')"


def bucket(term: str, num_features: int | str = NUM_FEATURES) -> str:
    """Return SQL for a term's bucket: the non-negative remainder of its signed 32-bit hash."""
    unsigned_hash = f"""list_reduce(
        [unicode(c)::BIGINT FOR c IN regexp_extract_all({term}, '(?s).')],
        lambda h, c: CASE WHEN c < 65536 THEN h * 31 + c
                          ELSE (h * 31 + 55232 + c // 1024) * 31 + 56320 + c % 1024
                     END % 4294967296,
        0::BIGINT)"""
    signed_hash = f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"
    return f"(({signed_hash} % {num_features} + {num_features}) % {num_features})::INT"


def token_occurrences_sql(documents: str) -> str:
    """Return SQL to explode a relation's ``text`` into one ``term`` and ``bucket`` row per token."""
    return f"""
    WITH words AS (SELECT * EXCLUDE (text), unnest({tokens("text")}) AS term FROM {documents})
    SELECT * FROM words
    JOIN (SELECT term, {bucket("term")} AS bucket FROM words GROUP BY term) USING (term)"""


def model_ctes(corpora: str = CORPUS) -> str:
    """Return CTEs that build per-corpus models from ``(corpus, doc_id, text, window_size)`` rows."""
    return f"""
WITH docs AS (
    SELECT *,
           row_number() OVER (PARTITION BY corpus ORDER BY doc_id) AS line_no,
           count(*) OVER (PARTITION BY corpus) AS n_docs,
           line_no <= window_size AS in_first,
           line_no > n_docs - window_size AS in_latest
    FROM ({corpora})),
tokens AS ({token_occurrences_sql("docs")}),
idf AS (
    SELECT corpus, bucket, count(DISTINCT doc_id) AS df, n_docs, ln((n_docs + 1) / (df + 1)) AS idf
    FROM tokens GROUP BY corpus, bucket, n_docs),
weights AS (
    SELECT corpus, doc_id, in_first, in_latest, bucket, count(*) AS tf, count(*) * idf AS tfidf
    FROM tokens JOIN idf USING (corpus, bucket)
    GROUP BY corpus, doc_id, in_first, in_latest, bucket, idf),
first_model AS (
    SELECT corpus, bucket, sum(tfidf) AS score FROM weights WHERE in_first GROUP BY ALL),
latest_model AS (
    SELECT corpus, bucket, sum(tfidf) AS score FROM weights WHERE in_latest GROUP BY ALL)
"""


def bucket_labels_sql(window: str) -> str:
    """Return SQL for the most frequent ``term`` per corpus and bucket within a document window."""
    return f"""(
    SELECT corpus, bucket, term FROM tokens WHERE {window} GROUP BY corpus, bucket, term
    QUALIFY row_number() OVER (PARTITION BY corpus, bucket ORDER BY count(*) DESC, term) = 1)"""


BODY_TOKENS = token_occurrences_sql(
    f"(SELECT body_id, account_id, received_at, {cleaned_body_sql('body')} AS text FROM mail_bodies)"
)
