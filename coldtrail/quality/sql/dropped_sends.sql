SELECT
    s.sent_on, s.message_type, s.address,
    CASE
        WHEN f.send_id IS NOT NULL THEN 'repeated'
        WHEN s.send_id IS NULL THEN 'incomplete'
        WHEN t.message_type IS NULL THEN 'unknown_type'
        WHEN a.slug IS NULL THEN 'no_lead'
        ELSE 'no_version'
    END AS reason,
    count(*) - count(DISTINCT f.send_id) AS lines_lost
FROM stg_sends AS s
LEFT JOIN fact_sends AS f ON f.send_id = s.send_id
LEFT JOIN message_types AS t ON t.message_type = s.message_type
LEFT JOIN address_to_lead AS a ON a.address = s.address
GROUP BY ALL
HAVING lines_lost > 0
