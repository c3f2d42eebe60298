SELECT l.*, coalesce(s.status, 'none') AS status
FROM (
    SELECT DISTINCT ON (loaded_at, slug) *
    FROM stg_leads
    WHERE slug IS NOT NULL
    -- A null list element must sort first here, so every other element gets a prefix.
    ORDER BY
        name DESC, developer DESC, listing_url DESC, website DESC, rating DESC, review_count DESC, price DESC,
        launched_on DESC, customer_data_declared DESC, store_data_declared DESC,
        declares_protected_customer_data DESC, [coalesce('+' || c, '') FOR c IN categories] DESC,
        has_ai_signal DESC, prequalify_tier DESC, tier DESC, contact_email DESC, email_confidence DESC,
        email_source DESC, verify_result DESC, verify_quality DESC, verified_on DESC
) AS l
JOIN status_loads USING (loaded_at)
LEFT JOIN (
    SELECT DISTINCT ON (loaded_at, contact_email) * FROM stg_lead_status ORDER BY priority, slug, status
) AS s ON s.loaded_at = status_load AND s.contact_email = l.contact_email
