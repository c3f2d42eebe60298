SELECT
    slug, lead_key, valid_from,
    concat_ws(
        ',',
        CASE WHEN d.name IS DISTINCT FROM l.name THEN 'name' END,
        CASE WHEN d.developer IS DISTINCT FROM l.developer THEN 'developer' END,
        CASE WHEN d.rating IS DISTINCT FROM l.rating THEN 'rating' END,
        CASE WHEN d.review_count IS DISTINCT FROM l.review_count THEN 'review_count' END,
        CASE WHEN d.price IS DISTINCT FROM l.price THEN 'price' END,
        CASE WHEN d.categories IS DISTINCT FROM l.categories THEN 'categories' END
    ) AS stale_columns,
    d.review_count AS stored_review_count, l.review_count AS latest_review_count
FROM dim_lead AS d
JOIN leads_with_status AS l USING (slug)
WHERE is_current AND loaded_at = (SELECT max(run) FROM runs) AND stale_columns <> ''
