WITH landed AS (
    SELECT
        seen_at,
        (SELECT count(*) FROM listings WHERE loaded_at = listings_load) AS listings,
        (SELECT count(*) FROM address_status WHERE loaded_at = status_load) AS address_status,
        (SELECT count(*) FROM send_log WHERE loaded_at <= seen_at) AS send_log,
        (SELECT count(*) FROM reply_log WHERE loaded_at = reply_load) AS reply_log
    FROM viewpoints
    WHERE seen_at IN (SELECT max(run) FROM runs GROUP BY CAST(run AS DATE))
)
SELECT
    CAST(seen_at AS DATE) AS load_date, file_name, seen_at AS loaded_at, record_count,
    seen_at = max(seen_at) OVER () AS is_latest
FROM landed UNPIVOT (record_count FOR file_name IN (listings, address_status, send_log, reply_log))
