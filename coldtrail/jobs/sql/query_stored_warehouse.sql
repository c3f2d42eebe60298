SELECT
    CAST(date_trunc('month', date_day) AS DATE) AS month_start,
    campaign_id,
    (SELECT campaign_name FROM dim_campaign AS c WHERE c.campaign_id = s.campaign_id) AS campaign_name,
    tier,
    count(*) AS emails_sent,
    count(*) FILTER (bounced) AS bounced,
    CAST(sum(humans + machines) AS BIGINT) AS inbound,
    CAST(sum(humans) AS BIGINT) AS human_replies
FROM answered_sends AS s
JOIN dim_lead USING (lead_key)
WHERE date_day BETWEEN DATE '2026-06-01' AND DATE '2027-12-31'
GROUP BY 1, 2, 4
