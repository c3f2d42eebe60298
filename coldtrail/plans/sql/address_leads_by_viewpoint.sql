WITH listed AS (
    SELECT seen_at, contact_email AS address, min(slug) AS first_slug, count(DISTINCT slug) AS lead_count
    FROM stg_leads JOIN viewpoints ON loaded_at = listings_load
    GROUP BY ALL
), credited AS (
    SELECT seen_at, contact_email AS address, first(slug ORDER BY priority, slug) AS status_slug
    FROM stg_lead_status JOIN viewpoints ON loaded_at = status_load
    GROUP BY ALL
)
SELECT
    seen_at, address, coalesce(status_slug, first_slug) AS slug, status_slug, first_slug,
    coalesce(lead_count, 0) AS lead_count
FROM listed
FULL JOIN credited USING (seen_at, address)
WHERE address IS NOT NULL
