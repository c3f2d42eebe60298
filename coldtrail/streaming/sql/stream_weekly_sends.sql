WITH emails AS (
    SELECT send_id, sent_on, message_type, bool_or(bounced) AS has_bounced
    FROM stg_sends
    WHERE send_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    CAST(date_trunc('week', sent_on) AS DATE) AS week_start, campaign_id, count(*) AS emails_sent,
    count(*) FILTER (touch_number = 1) AS first_touches,
    count(*) FILTER (has_bounced) AS bounced, count(*) FILTER (NOT has_bounced) AS delivered
FROM emails
JOIN message_types USING (message_type)
GROUP BY ALL
