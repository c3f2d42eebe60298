WITH turns AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY slug ORDER BY loaded_at) AS valid_to
    FROM lead_events
    WHERE change <> 'unchanged'
)
SELECT
    md5(slug || '|' || CAST(loaded_at AS VARCHAR)) AS lead_key, l.* EXCLUDE (loaded_at),
    loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM leads_with_status AS l
JOIN turns USING (slug, loaded_at)
