SELECT
    'mart_weekly_funnel' AS export_name, CAST(week_start AS VARCHAR) AS row_key,
    unnest(['emails_sent', 'delivered', 'human_replies']) AS measure,
    unnest(CAST([emails_sent, delivered, human_replies] AS DOUBLE[])) AS value
FROM mart_weekly_funnel
UNION ALL
SELECT
    'mart_reply_rate_by_message_type', message_type,
    unnest(['sends', 'delivered', 'human_replies', 'reply_rate']),
    unnest([sends, delivered, human_replies, reply_rate])
FROM mart_reply_rate_by_message_type
