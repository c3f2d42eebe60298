WITH spells AS (
    SELECT slug, loaded_at AS removed_at, lead(loaded_at) OVER (PARTITION BY slug ORDER BY loaded_at) AS returned_at
    FROM lead_events
    QUALIFY change = 'removed'
)
SELECT
    spells.*,
    count(*) FILTER (sent_on >= removed_at AND sent_on < coalesce(returned_at, 'infinity')) AS sends_while_absent
FROM spells
LEFT JOIN fact_sends USING (slug)
GROUP BY ALL
