SELECT
    loaded_at, id AS send_id, day AS sent_on, label AS message_type, address,
    token[4] IS NOT DISTINCT FROM 'bounced' AS bounced,
    CASE WHEN starts_with(token[4], '<') THEN token[4] END AS message_id
FROM log_entries
WHERE source_table = 'send_log' AND day IS NOT NULL
