WITH first_touches AS (
    SELECT address, min(sent_on) AS first_touch_on FROM fact_sends WHERE touch_number = 1 GROUP BY address
)
SELECT
    reply_id, received_on, kind, address,
    CASE
        WHEN first_touch_on IS NOT NULL THEN 'before_first_touch'
        WHEN address IN (SELECT address FROM fact_sends) THEN 'no_first_touch'
        WHEN address IN (SELECT address FROM stg_sends) THEN 'sends_dropped'
        ELSE 'never_mailed'
    END AS reason,
    first_touch_on
FROM fact_replies
LEFT JOIN first_touches USING (address)
WHERE send_id IS NULL
