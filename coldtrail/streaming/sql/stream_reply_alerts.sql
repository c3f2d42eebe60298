SELECT DISTINCT ON (reply_id)
    reply_id, received_on, r.address, send_id, slug, campaign_id, received_on - sent_on AS days_to_reply
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM stg_replies WHERE kind = 'reply' AND reply_id IS NOT NULL) AS r
LEFT JOIN fact_sends AS s ON s.address = r.address AND touch_number = 1 AND sent_on <= received_on
ORDER BY days_to_reply, send_id
