SELECT
    slug,
    dense_rank() OVER (ORDER BY coalesce(t.campaign_id, 'NULL')) - 1e0 AS campaign_id,
    dense_rank() OVER (ORDER BY coalesce(t.tier, 'NULL')) - 1e0 AS tier,
    dense_rank() OVER (ORDER BY coalesce(t.email_confidence, 'NULL')) - 1e0 AS email_confidence,
    dense_rank() OVER (ORDER BY coalesce(t.verify_result, 'NULL')) - 1e0 AS verify_result,
    dense_rank() OVER (ORDER BY coalesce(t.mailbox_role, 'NULL')) - 1e0 AS mailbox_role,
    (MAP {'yes': 1e0, 'true': 1e0, 'no': 0e0, 'false': 0e0})[t.declares_protected_customer_data]
        AS declares_protected_customer_data,
    CAST(has_ai_signal AS DOUBLE) AS has_ai_signal, rating, CAST(review_count AS DOUBLE) AS review_count,
    CAST(launched_year AS DOUBLE) AS launched_year, CAST(category_count AS DOUBLE) AS category_count,
    CAST(replied AS INTEGER) AS label
FROM mart_ml_training_set AS t
