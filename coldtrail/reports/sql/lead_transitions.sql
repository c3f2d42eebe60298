WITH moves AS (
    SELECT slug, attribute, lag(value) OVER versions AS from_value, value AS to_value
    FROM snap_leads UNPIVOT INCLUDE NULLS (value FOR attribute IN (tier, email_confidence, verify_result, status))
    WINDOW versions AS (PARTITION BY slug, attribute ORDER BY valid_from)
    QUALIFY row_number() OVER versions > 1
)
SELECT attribute, from_value, to_value, count(*) AS transitions, count(DISTINCT slug) AS leads
FROM moves
WHERE from_value IS DISTINCT FROM to_value
GROUP BY ALL
