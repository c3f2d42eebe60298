SELECT
    campaign_id, campaign_name, count(send_id) AS sends, count(*) FILTER (touch_number = 1) AS first_touches,
    count(*) FILTER (s.delivered) AS delivered, count(DISTINCT slug) FILTER (s.delivered) AS leads_reached,
    CAST(coalesce(sum(humans), 0) AS BIGINT) AS human_replies,
    count(DISTINCT slug) FILTER (humans > 0) AS leads_replied,
    human_replies / nullif(count(*) FILTER (s.delivered), 0) AS reply_rate, sends >= 50 AS enough_sends
FROM campaigns
LEFT JOIN answered_sends AS s USING (campaign_id)
GROUP BY campaign_id, campaign_name
