WITH totals AS (
    SELECT
        CAST(sum(emails_sent) AS BIGINT) AS emails_sent, (SELECT count(*) FROM fact_sends) AS sends,
        CAST(sum(human_replies) AS BIGINT) AS human_replies,
        (SELECT count(*) FROM fact_replies WHERE is_human_reply) AS replies
    FROM mart_weekly_funnel
)
SELECT * FROM totals WHERE emails_sent <> sends OR human_replies <> replies
