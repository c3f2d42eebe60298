WITH stored AS (
    SELECT DISTINCT ON (reply_id) * EXCLUDE (seen_at)
    FROM reply_upserts
    WHERE seen_at <= (SELECT run FROM previous_run)
    ORDER BY seen_at DESC
), taken AS (
    SELECT * FROM replies_to_previous_sends
    WHERE coalesce(received_on >= (SELECT max(received_on) - 14 FROM stored), true)
)
SELECT *, if(reply_id IN (SELECT reply_id FROM stored), 'replaced', 'inserted') AS action FROM taken
UNION ALL
SELECT *, 'kept' FROM stored WHERE reply_id NOT IN (SELECT reply_id FROM taken)
