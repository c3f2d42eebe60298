WITH answers AS (
    SELECT message_type, count(*) AS n FROM fact_replies WHERE is_human_reply GROUP BY message_type
)
SELECT
    message_type, campaign_id, touch_number, count(*) AS sends,
    count(*) FILTER (s.bounced) AS bounced, count(*) FILTER (s.delivered) AS delivered,
    coalesce(n, 0) AS human_replies,
    (20000 * human_replies // nullif(count(*) FILTER (s.delivered), 0) + 1) // 2 / 10000 AS reply_rate,
    min(sent_on) AS first_sent_on, max(sent_on) AS last_sent_on
FROM fact_sends AS s
LEFT JOIN answers USING (message_type)
GROUP BY message_type, campaign_id, touch_number, n
