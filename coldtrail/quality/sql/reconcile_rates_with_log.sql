WITH tally AS (
    SELECT message_type, count(*) AS logged_sends, count(*) FILTER (bounced) AS logged_bounces
    FROM stg_sends
    GROUP BY message_type
)
SELECT
    tally.*, coalesce(sends, 0) AS mart_sends, coalesce(bounced, 0) AS mart_bounces,
    logged_sends - mart_sends AS missing_sends, missing_sends = 0 AND logged_bounces = mart_bounces AS agrees
FROM tally
LEFT JOIN mart_reply_rate_by_message_type USING (message_type)
