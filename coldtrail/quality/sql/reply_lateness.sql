WITH entries AS (
    SELECT reply_id, received_on, min(loaded_at) AS entered_at
    FROM stg_replies
    WHERE reply_id IS NOT NULL
    GROUP BY ALL
), needs AS (
    SELECT greatest((SELECT max(received_on) FROM entries WHERE entered_at < e.entered_at) - received_on, 0) AS days
    FROM entries AS e
)
SELECT days AS lookback_days, count(*) AS replies, (SELECT count(*) FROM needs WHERE days > n.days) AS still_missed
FROM needs AS n
GROUP BY days
