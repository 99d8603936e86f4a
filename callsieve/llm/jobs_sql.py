"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""

from callsieve.llm.jobs import BLOCKED_DOMAINS, URL_RULES

_LOWERCASE_ARGS_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
blocked AS (SELECT unnest({list(BLOCKED_DOMAINS)}) AS host),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_ARGS_SQL}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, if(EXISTS (FROM blocked b WHERE ends_with('.' || p.host, '.' || b.host)), 'block', 'allow'))
           AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_ARGS_SQL}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
               AS passage
    FROM items),
text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
    FROM text_windows JOIN item_windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
