SELECT DISTINCT ON (slug)
    slug, sent_on, campaign_id, tier, declares_protected_customer_data, has_ai_signal, email_confidence,
    verify_result, rating, review_count, year(launched_on) AS launched_year, category_count,
    regexp_extract(address, '^[^@]*') AS mailbox_role,
    EXISTS (SELECT 1 FROM fact_replies AS r WHERE r.slug = s.slug AND is_human_reply) AS replied
FROM fact_sends AS s
JOIN dim_lead USING (lead_key, slug)
WHERE touch_number = 1
ORDER BY sent_on, campaign_id, send_id
