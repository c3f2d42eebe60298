-- The moments from which the facts can be seen, with the newest loads then: each run, and the end of time.
SELECT
    seen_at,
    (SELECT max(loaded_at) FROM listings WHERE loaded_at <= seen_at) AS listings_load,
    (SELECT max(loaded_at) FROM address_status WHERE loaded_at <= seen_at) AS status_load,
    (SELECT max(loaded_at) FROM reply_log WHERE loaded_at <= seen_at) AS reply_load
FROM (SELECT run AS seen_at FROM runs UNION ALL SELECT TIMESTAMP 'infinity')
