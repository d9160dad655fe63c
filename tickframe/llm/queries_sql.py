"""DuckDB SQL reference implementations of the URL, near-duplicate and passage queries, without indexes or sketches."""

from tickframe.llm.queries import URL_RULES

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x20\x09-\x0D]+')"
)

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS page_row
    FROM pages
), rules AS (
    SELECT *, split_part(rule, '/', 1) AS rule_host, rule[len(rule_host) + 1:] AS rule_path
    FROM (VALUES {", ".join(map(str, URL_RULES))}) AS listed(verdict, rule)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY len(rule) DESC) = 1
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(shingle, ' ') AS shingle
    FROM (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
        )
    )
    WHERE len(shingle) = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n AS n_shingles, min(found) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REMOVED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, word, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined FROM kept GROUP BY ALL
) USING (doc_id)
"""
