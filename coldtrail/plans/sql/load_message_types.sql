SELECT *, campaign_id IN (SELECT campaign_id FROM campaigns) AS known_campaign
FROM message_types
