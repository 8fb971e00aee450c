"""DuckDB reference queries for ``plans.corpus``, excluding those that require decoding bytes."""

from termtide.plans.shared_sql import ACCOUNT_CORPORA, model_ctes

EXPORT_CORPUS_TEXT = """
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY doc_id) AS line_no,
       replace(replace(coalesce(text, ''), chr(13), ' '), chr(10), ' ') AS text
FROM corpus_docs
"""

FIRST_N_DOCS = "SELECT doc_id, text FROM corpus_docs ORDER BY doc_id LIMIT 500"

LATEST_N_DOCS = "SELECT doc_id, text FROM corpus_docs ORDER BY doc_id DESC LIMIT 500"

WINDOW_DOCUMENTS = f"""{model_ctes(ACCOUNT_CORPORA)}
SELECT doc_id, corpus AS account_id, line_no, in_first, in_latest
FROM docs WHERE in_first OR in_latest
"""
