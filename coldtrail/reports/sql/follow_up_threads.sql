WITH threads AS (
    SELECT DISTINCT ON (f.send_id)
        f.send_id, f.campaign_id, f.touch_number, f.sent_on, o.send_id AS first_send_id,
        f.sent_on - o.sent_on AS days_since_first
    FROM fact_sends AS f
    LEFT JOIN fact_sends AS o
        ON o.address = f.address AND o.campaign_id = f.campaign_id AND o.touch_number = 1 AND o.sent_on <= f.sent_on
    WHERE f.touch_number > 1
    ORDER BY days_since_first, first_send_id
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM fact_replies AS r WHERE r.send_id = first_send_id AND is_human_reply AND received_on < t.sent_on
    ) AS already_answered
FROM threads AS t
