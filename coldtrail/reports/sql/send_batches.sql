SELECT
    sent_on, message_type, campaign_id, strftime(sent_on, '%A') AS day_name, count(*) AS sends,
    count(*) FILTER (s.bounced) AS bounced, count(*) FILTER (s.bounced) / count(*) AS bounce_rate,
    CAST(sum(humans) AS BIGINT) AS human_replies, CAST(sum(machines) AS BIGINT) AS machine_responses
FROM answered_sends AS s
GROUP BY sent_on, message_type, campaign_id
