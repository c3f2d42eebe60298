SELECT DISTINCT ON (reply_id) * EXCLUDE (seen_at)
FROM reply_upserts
ORDER BY seen_at DESC
