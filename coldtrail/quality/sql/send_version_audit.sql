SELECT
    campaign_id,
    CASE
        WHEN valid_from > sent_on THEN 'before_history' WHEN valid_to <= sent_on THEN 'after_removal'
        ELSE 'in_force'
    END AS version_match,
    count(*) AS sends, count(*) FILTER (touch_number = 1) AS first_touches, count(DISTINCT slug) AS leads,
    max(CASE
        WHEN valid_from > sent_on THEN CAST(valid_from AS DATE) - sent_on
        WHEN valid_to <= sent_on THEN sent_on - CAST(valid_to AS DATE)
        ELSE 0
    END) AS max_days_off
FROM fact_sends
JOIN dim_lead USING (lead_key, slug)
GROUP BY ALL
