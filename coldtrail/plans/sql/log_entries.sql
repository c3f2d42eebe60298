-- The lines of both logs that are neither blank nor comments. A rejected line has no day.
SELECT
    *,
    string_split(trim(line, ' '), ' ') AS token,
    CASE WHEN token[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND token[1] >= '0001'
        THEN try_cast(token[1] AS DATE) END AS day,
    token[2] AS label,
    lower(token[3]) AS address,
    md5(token[1] || '|' || label || '|' || address) AS id
FROM (
    SELECT 'send_log' AS source_table, loaded_at, line FROM send_log
    UNION ALL
    SELECT 'reply_log', loaded_at, line FROM reply_log
)
WHERE trim(line, ' ') <> '' AND line[1] <> '#'
