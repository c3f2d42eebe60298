SELECT loaded_at, id AS reply_id, day AS received_on, label AS kind, address
FROM log_entries
WHERE source_table = 'reply_log' AND day IS NOT NULL
