-- Every value of every checked relation, as text.
WITH stacked AS (
    SELECT 'campaigns' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM campaigns
    UNION ALL BY NAME
    SELECT 'message_types' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM message_types
    UNION ALL BY NAME
    SELECT 'stg_leads' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM stg_leads
    WHERE stg_leads.loaded_at = (SELECT max(loaded_at) FROM listings)
    UNION ALL BY NAME
    SELECT 'stg_lead_status' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM stg_lead_status
    WHERE stg_lead_status.loaded_at = (SELECT max(loaded_at) FROM address_status)
    UNION ALL BY NAME
    SELECT 'stg_sends' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM stg_sends
    UNION ALL BY NAME
    SELECT 'stg_replies' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM stg_replies
    WHERE stg_replies.loaded_at = (SELECT max(loaded_at) FROM reply_log)
    UNION ALL BY NAME
    SELECT 'dim_lead' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM dim_lead
    UNION ALL BY NAME
    SELECT 'dim_date' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_campaign' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM dim_campaign
    UNION ALL BY NAME
    SELECT 'fact_sends' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM fact_sends
    UNION ALL BY NAME
    SELECT 'fact_replies' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM fact_replies
    UNION ALL BY NAME
    SELECT 'mart_weekly_funnel' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM mart_weekly_funnel
    UNION ALL BY NAME
    SELECT 'mart_reply_rate_by_message_type' AS relation, CAST(COLUMNS(*) AS VARCHAR)
    FROM mart_reply_rate_by_message_type
    UNION ALL BY NAME
    SELECT 'mart_ml_training_set' AS relation, CAST(COLUMNS(*) AS VARCHAR) FROM mart_ml_training_set
)
SELECT relation, column_name, relation || '.' || column_name AS target, value
FROM stacked UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (relation))))
