SELECT
    campaign_id, count(*) AS lead_count, count(*) FILTER (replied) AS positives, lead_count - positives AS negatives,
    positives >= 5 AND negatives >= 5 AS can_cross_validate,
    greatest(5 - positives, 0) AS positives_needed, greatest(5 - negatives, 0) AS negatives_needed
FROM mart_ml_training_set
GROUP BY ROLLUP (campaign_id)
