WITH delays AS (
    SELECT
        t.sent_on,
        (SELECT min(received_on) FROM fact_replies AS r WHERE r.slug = t.slug AND is_human_reply) - t.sent_on AS delay
    FROM mart_ml_training_set AS t
)
SELECT
    CAST(date_trunc('week', sent_on) AS DATE) AS week_start, count(*) AS leads,
    count(*) FILTER (delay <= 7) AS within_7_days, count(*) FILTER (delay <= 14) AS within_14_days,
    count(*) FILTER (delay <= 28) AS within_28_days, count(delay) AS ever_replied
FROM delays
GROUP BY ALL
