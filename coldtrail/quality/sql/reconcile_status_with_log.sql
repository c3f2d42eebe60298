WITH claimed AS (
    SELECT contact_email, first(status ORDER BY priority, slug, status) AS status
    FROM stg_lead_status
    WHERE loaded_at = (SELECT max(loaded_at) FROM address_status) AND contact_email IS NOT NULL
    GROUP BY contact_email
)
SELECT
    contact_email, status,
    CASE bool_or(bounced) WHEN true THEN 'bounced' WHEN false THEN 'sent' ELSE 'unsent' END AS log_status,
    max(sent_on) AS last_sent_on
FROM claimed
LEFT JOIN stg_sends ON address = contact_email
GROUP BY contact_email, status
HAVING (status = log_status OR (status = 'queued' AND log_status = 'unsent')) IS NOT TRUE
