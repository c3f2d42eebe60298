SELECT
    'mart_weekly_funnel' AS export_name, row_number() OVER (ORDER BY week_start) AS position,
    CAST(week_start AS VARCHAR) AS row_key, 9 AS field_count
FROM mart_weekly_funnel
UNION ALL
SELECT 'mart_reply_rate_by_message_type', row_number() OVER (ORDER BY first_sent_on, message_type), message_type, 10
FROM mart_reply_rate_by_message_type
UNION ALL
SELECT 'mart_ml_training_set', row_number() OVER (ORDER BY sent_on, slug), slug, 14
FROM mart_ml_training_set
UNION ALL
SELECT 'dim_campaign', row_number() OVER (ORDER BY first_sent_on, campaign_id), campaign_id, 6
FROM dim_campaign
