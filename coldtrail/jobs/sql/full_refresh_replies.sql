SELECT
    reply_id,
    CASE
        WHEN old.reply_id IS NULL THEN 'added'
        WHEN new.reply_id IS NULL THEN 'removed'
        WHEN (old.send_id, old.lead_key) IS DISTINCT FROM (new.send_id, new.lead_key) THEN 'reattributed'
    END AS change,
    received_on, kind, old.send_id AS old_send_id, new.send_id AS new_send_id,
    old.lead_key AS old_lead_key, new.lead_key AS new_lead_key
FROM fact_replies_incremental AS old
FULL JOIN fact_replies AS new USING (reply_id, received_on, kind)
WHERE change IS NOT NULL
