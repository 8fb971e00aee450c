"""DuckDB reference SQL for ``plans.vectors``."""

from termtide.plans.shared_sql import bucket


def _is_valid(vector: str) -> str:
    return f"""coalesce(
        {vector}.size > 0 AND len({vector}.indices) = len({vector}.values)
        AND len([x FOR x IN {vector}.values IF isfinite(x)]) = len({vector}.values)
        AND {vector}.indices
            = list_sort(list_distinct([i FOR i IN {vector}.indices IF i >= 0 AND i < {vector}.size])),
        false)"""


def _value_at(vector: str, index: str) -> str:
    return f"coalesce({vector}.values[list_position({vector}.indices, {index})], 0)"


_ENTRIES = f"""
SELECT vector_id, account_id, vec.size AS vec_size,
       unnest(range(len(vec.indices)))::INT AS entry_no,
       unnest(vec.indices) AS idx, unnest(vec.values) AS weight
FROM term_vectors WHERE {_is_valid("vec")}
"""

UNPACK_VECTORS = f"SELECT * EXCLUDE (account_id) FROM ({_ENTRIES})"

SUM_VECTORS = f"""
SELECT account_id, vec_size, idx, sum(weight) AS total, count(*) AS n_vectors
FROM ({_ENTRIES}) GROUP BY ALL
"""

SPARSE_ADD = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT ({_is_valid("a")} AND {_is_valid("b")}) THEN 'invalid'
                   WHEN a.size != b.size THEN 'size_mismatch' ELSE 'ok' END AS status,
           if(status = 'ok', list_sort(list_distinct(a.indices || b.indices)), NULL) AS merged
    FROM vector_pairs)
SELECT pair_id, status, CASE WHEN status = 'ok' THEN a.size END AS vec_size, merged AS vec_indices,
       [{_value_at("a", "i")} + {_value_at("b", "i")} FOR i IN merged] AS vec_values
FROM judged
"""

SPARSE_GET = f"""
SELECT vector_id, term, {bucket("term", "vec.size")} AS idx,
       list_contains(vec.indices, idx) AS is_stored, {_value_at("vec", "idx")} AS weight
FROM (SELECT *, unnest(['spark', 'the', 'thisShouldntHaveAScore']) AS term
      FROM term_vectors WHERE {_is_valid("vec")})
"""
