"""Reference DuckDB SQL for some of the ``queries``, used by the tests to verify their results."""

from coldtrail.llm.queries import URL_RULES

URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT line[:5] AS verdict, line[7:] AS rule, split_part(rule, '/', 1) AS domain, rule[len(domain) + 1:] AS start
    FROM unnest({URL_RULES}) AS lines(line)),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN LATERAL (
    SELECT rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    ORDER BY len(rule) DESC LIMIT 1) ON true
"""

WARC_RECORDS_SQL = """
WITH marked AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(string_split(text, chr(10)), [NULL]) AS lines
    FROM documents),
numbered AS (
    SELECT row_id, doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM numbered),
judged AS (
    SELECT *, coalesce(content, '') <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed
    FROM trimmed)
SELECT doc_id,
       if(bool_and(removed), '', string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed)) AS text,
       count(*) FILTER (removed) AS n_removed_lines
FROM judged
GROUP BY row_id, doc_id
"""
