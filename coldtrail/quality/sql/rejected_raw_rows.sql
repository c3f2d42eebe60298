SELECT source_table, loaded_at, 'bad_date' AS reason, line AS raw_value FROM log_entries WHERE day IS NULL
UNION ALL
SELECT 'address_status', loaded_at, 'bad_priority', priority FROM typed_status_rows WHERE rejected
