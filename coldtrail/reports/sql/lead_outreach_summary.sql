SELECT
    s.slug, min(sent_on) AS first_sent_on, max(sent_on) AS last_sent_on, count(*) AS sends,
    count(*) FILTER (bounced) AS bounced, count(DISTINCT campaign_id) AS campaigns,
    CAST(sum(humans) AS BIGINT) AS human_replies, CAST(sum(machines) AS BIGINT) AS machine_responses,
    (SELECT min(received_on) FROM fact_replies AS r WHERE r.slug = s.slug AND is_human_reply) AS first_reply_on,
    is_current IS NOT NULL AS is_listed, tier AS current_tier, status AS current_status
FROM answered_sends AS s
LEFT JOIN dim_lead AS d ON d.slug = s.slug AND is_current
GROUP BY s.slug, is_current, tier, status
