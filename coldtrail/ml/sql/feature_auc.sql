-- The Mann-Whitney form: the positives' ranks, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT
        feature, label,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM feature_matrix UNPIVOT (score FOR feature IN (COLUMNS(* EXCLUDE (slug, label))))
    WINDOW by_score AS (PARTITION BY feature ORDER BY score)
)
SELECT
    feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM unnest([
    'declares_protected_customer_data', 'has_ai_signal', 'rating', 'review_count', 'launched_year', 'category_count'
]) AS features(feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
