SELECT
    campaign_id, count(*) AS sends, count(DISTINCT address) AS addresses,
    count(*) FILTER (bounced) AS bounced_again
FROM fact_sends AS s
WHERE EXISTS (SELECT 1 FROM fact_sends AS b WHERE b.address = s.address AND b.bounced AND b.sent_on < s.sent_on)
GROUP BY campaign_id
