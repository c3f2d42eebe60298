WITH mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(run)), max(run), INTERVAL 7 DAYS)) AS monday FROM runs
)
SELECT CAST(monday AS DATE) AS week_start, tier, status, count(*) AS leads, count(contact_email) AS with_address
FROM mondays
JOIN snap_leads ON valid_from <= monday AND monday < coalesce(valid_to, 'infinity')
GROUP BY ALL
