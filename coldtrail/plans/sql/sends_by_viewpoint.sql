WITH emails AS (
    SELECT DISTINCT ON (seen_at, send_id) *
    FROM stg_sends
    JOIN message_types USING (message_type)
    JOIN viewpoints ON loaded_at <= seen_at
    ORDER BY bounced DESC, message_id
)
SELECT
    seen_at, send_id,
    coalesce(
        arg_max(d.lead_key, valid_from) FILTER (valid_from <= sent_on), arg_min(d.lead_key, valid_from)
    ) AS lead_key,
    a.slug, campaign_id, sent_on AS date_day, sent_on, message_type, touch_number, address,
    bounced, NOT bounced AS delivered, message_id
FROM emails
LEFT JOIN address_leads_by_viewpoint AS a USING (seen_at, address)
LEFT JOIN dim_lead AS d ON d.slug = a.slug AND valid_from <= seen_at
GROUP BY ALL
HAVING count(d.lead_key) > 0
