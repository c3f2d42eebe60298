WITH counted AS (
    SELECT feature, coalesce(raw, 'NULL') AS value, count(*) AS lead_count
    FROM mart_ml_training_set UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (campaign_id, tier, email_confidence, verify_result, mailbox_role)
    )
    GROUP BY ALL
)
SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code, lead_count
FROM counted
