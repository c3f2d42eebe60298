WITH steps AS (
    SELECT loaded_at AS later, lag(loaded_at) OVER (ORDER BY loaded_at) AS earlier
    FROM (SELECT DISTINCT loaded_at FROM reply_log)
)
SELECT
    later AS loaded_at, reply_id, if(min(r.loaded_at) = later, 'entered', 'withdrawn') AS edit,
    received_on, kind, address, CAST(later AS DATE) - received_on AS age_days
FROM stg_replies AS r
JOIN steps ON r.loaded_at IN (earlier, later)
WHERE earlier IS NOT NULL AND reply_id IS NOT NULL
GROUP BY later, reply_id, received_on, kind, address
HAVING count(DISTINCT r.loaded_at) = 1
