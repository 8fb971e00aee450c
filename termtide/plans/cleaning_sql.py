"""DuckDB reference queries for ``plans.cleaning``."""

from termtide.plans.shared_sql import kept_lines, lines

_JOINED_LINES = rf"""coalesce(
    array_to_string([regexp_replace(k, '\f$', '') FOR k IN {kept_lines("body")}], ' '), '')"""
_BODY_LINES = f"""(
    SELECT body_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT body_id, {lines("body")} AS lines FROM mail_bodies))"""

CLEAN_BODIES = f"""
SELECT body_id, regexp_replace({_JOINED_LINES}, '[^a-zA-Z0-9]', ' ', 'g') AS text,
       len({lines("body")}) AS n_lines, len({kept_lines("body")}) AS n_kept
FROM mail_bodies WHERE body != ''
"""

CLASSIFY_BODY_LINES = rf"""
SELECT *, CASE regexp_extract(line, '^[\x00-\x20]*(>|<|On)', 1)
          WHEN '>' THEN 'quoted' WHEN '<' THEN 'markup' WHEN 'On' THEN 'attribution' ELSE 'kept'
          END AS kind
FROM {_BODY_LINES}
"""

ATTRIBUTION_RULE_AUDIT = rf"""
SELECT regexp_extract(line, '^[\x00-\x20]*(On[a-zA-Z]*)', 1) AS first_word,
       count(*) AS n_lines,
       count(DISTINCT body_id) AS n_bodies,
       count(*) FILTER (regexp_matches(line, 'wrote:[\x00-\x20]*$')) AS n_wrote,
       sum(len(regexp_extract_all(line, '[a-zA-Z0-9]{{3,}}')))::BIGINT AS tokens_lost
FROM {_BODY_LINES} WHERE first_word != '' GROUP BY first_word
"""

DROP_EMPTY_BODY = "SELECT body_id, body FROM mail_bodies WHERE length(body) > 0"

SPLIT_LINES = f"SELECT body_id, {lines('body')} AS lines FROM mail_bodies"

DROP_QUOTED_LINES = (
    f"SELECT body_id, {kept_lines('body', '>')} AS lines FROM mail_bodies"
)

DROP_MARKUP_LINES = (
    f"SELECT body_id, {kept_lines('body', '<')} AS lines FROM mail_bodies"
)

DROP_ATTRIBUTION_LINES = (
    f"SELECT body_id, {kept_lines('body', 'On')} AS lines FROM mail_bodies"
)

STRIP_LINE_END = (
    rf"SELECT * REPLACE (regexp_replace(line, '\f$', '') AS line) FROM {_BODY_LINES}"
)

JOIN_LINES = f"SELECT body_id, {_JOINED_LINES} AS text FROM mail_bodies"

SCRUB_TEXT = """
SELECT body_id, regexp_replace(body, '[^a-zA-Z0-9]', ' ', 'g') AS text FROM mail_bodies
"""
