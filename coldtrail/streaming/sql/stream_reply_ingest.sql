WITH cutoffs AS (
    SELECT loaded_at, (
        SELECT max(received_on) - 14 FROM stg_replies AS r WHERE r.loaded_at < l.loaded_at AND reply_id IS NOT NULL
    ) AS cutoff
    FROM (SELECT DISTINCT loaded_at FROM reply_log) AS l
)
SELECT reply_id, received_on, kind, address, min(loaded_at) AS first_loaded_at
FROM stg_replies
JOIN cutoffs USING (loaded_at)
WHERE reply_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(cutoff IS NULL OR received_on >= cutoff)
