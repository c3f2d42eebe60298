WITH delays AS (
    SELECT campaign_id, kind, count(*) AS messages, list(days_to_reply ORDER BY days_to_reply) AS days
    FROM fact_replies
    WHERE send_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    campaign_id, kind, messages, list_avg(days) AS mean_days,
    days[(messages + 1) // 2] AS median_days, days[(9 * messages + 9) // 10] AS p90_days, days[-1] AS max_days,
    len([d FOR d IN days IF d = 0]) AS same_day, len([d FOR d IN days IF d > 14]) AS over_14_days
FROM delays
