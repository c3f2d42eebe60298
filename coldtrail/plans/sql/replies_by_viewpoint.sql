WITH messages AS (
    SELECT DISTINCT seen_at, reply_id, received_on, kind, address
    FROM stg_replies JOIN viewpoints ON loaded_at = reply_load
    WHERE reply_id IS NOT NULL
), openers AS (
    SELECT DISTINCT ON (seen_at, address, sent_on) *
    FROM sends_by_viewpoint
    WHERE touch_number = 1
    ORDER BY send_id
)
SELECT
    m.seen_at, reply_id, send_id, lead_key, slug, campaign_id, received_on AS date_day, received_on, kind,
    kind = 'reply' AS is_human_reply, m.address, message_type, sent_on,
    date_diff('day', sent_on, received_on) AS days_to_reply
FROM messages AS m
ASOF LEFT JOIN openers AS o ON m.seen_at = o.seen_at AND m.address = o.address AND received_on >= sent_on
