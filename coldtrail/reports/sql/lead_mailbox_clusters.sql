-- Walks out from the smallest slug of every mailbox, which includes the smallest of every cluster.
WITH RECURSIVE used AS (
    SELECT DISTINCT slug, contact_email AS address FROM stg_leads WHERE slug IS NOT NULL
), hops AS (
    SELECT DISTINCT a.address, b.address AS next_address FROM used AS a JOIN used AS b USING (slug)
), reached AS (
    SELECT min(slug) AS origin, address FROM used WHERE address IS NOT NULL GROUP BY address
    UNION
    SELECT origin, next_address FROM reached JOIN hops USING (address)
), labelled AS (
    SELECT slug, address, coalesce(min(origin) OVER (PARTITION BY slug), slug) AS cluster_id
    FROM used
    LEFT JOIN (SELECT address, min(origin) AS origin FROM reached GROUP BY address) USING (address)
), sizes AS (
    SELECT cluster_id, count(DISTINCT slug) AS cluster_leads, count(DISTINCT address) AS cluster_addresses
    FROM labelled
    GROUP BY cluster_id
)
SELECT DISTINCT slug, cluster_id, cluster_leads, cluster_addresses
FROM labelled
JOIN sizes USING (cluster_id)
