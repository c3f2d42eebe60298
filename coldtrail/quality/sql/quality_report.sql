WITH results AS (
    SELECT
        split_part(target, '.', 1) AS relation, d.check_name, split_part(target, '.', 2) AS column_name,
        CAST(CASE
            WHEN d.check_name IN ('unique', 'accepted_values') THEN count(occurrences)
            ELSE coalesce(sum(occurrences), 0)
        END AS BIGINT) AS failures
    FROM declared_checks AS d
    LEFT JOIN offending_values AS o ON o.check_name = d.check_name AND o.relation || '.' || o.column_name = target
    GROUP BY target, d.check_name
    UNION ALL
    SELECT 'fact_sends', 'send_counts', '', count(*) FROM check_send_counts
    UNION ALL
    SELECT 'mart_weekly_funnel', 'funnel_sums', '', count(*) FROM check_funnel_sums
    UNION ALL
    SELECT 'dim_lead', 'one_current_version', '', count(*)
    FROM (SELECT slug FROM dim_lead WHERE is_current GROUP BY slug HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_replies', 'replies_follow_sends', '', count(*) FROM fact_replies WHERE days_to_reply < 0
    UNION ALL
    SELECT 'stg_replies', 'no_future_replies', '', count(*)
    FROM check_no_future_replies WHERE loaded_at = (SELECT max(loaded_at) FROM reply_log)
)
SELECT *, failures = 0 AS passed FROM results
