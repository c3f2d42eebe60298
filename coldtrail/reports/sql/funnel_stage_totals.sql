WITH totals (position, stage, total) AS (
    SELECT 1, 'listings', count(DISTINCT slug) FROM listings WHERE loaded_at = (SELECT max(run) FROM runs)
    UNION ALL
    SELECT 2, 'addresses', count(DISTINCT contact_email)
    FROM stg_lead_status WHERE loaded_at = (SELECT max(loaded_at) FROM address_status)
    UNION ALL SELECT 3, 'leads_contacted', sum(leads_first_contacted) FROM mart_weekly_funnel
    UNION ALL SELECT 4, 'emails_sent', sum(sends) FROM mart_reply_rate_by_message_type
    UNION ALL SELECT 5, 'delivered', sum(delivered) FROM mart_reply_rate_by_message_type
    UNION ALL SELECT 6, 'inbound', sum(machine_responses) FROM mart_weekly_funnel
    UNION ALL SELECT 6, 'inbound', sum(human_replies) FROM mart_reply_rate_by_message_type
    UNION ALL SELECT 7, 'human_replies', sum(human_replies) FROM mart_reply_rate_by_message_type
)
SELECT position, stage, CAST(coalesce(sum(total), 0) AS BIGINT) AS total FROM totals GROUP BY ALL
