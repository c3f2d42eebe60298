SELECT
    send_id,
    CASE
        WHEN new.send_id IS NULL THEN 'dropped'
        WHEN new.lead_key <> old.lead_key THEN 'relinked'
        WHEN new.bounced <> old.bounced THEN 'bounced_later'
    END AS change,
    old.sent_on, old.address, old.slug AS old_slug, new.slug AS new_slug
FROM sends_by_viewpoint AS old
LEFT JOIN fact_sends AS new USING (send_id)
WHERE seen_at = (SELECT run FROM runs WHERE age = 2) AND change IS NOT NULL
