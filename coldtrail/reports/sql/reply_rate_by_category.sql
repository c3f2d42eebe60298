WITH tagged AS (
    SELECT slug, humans, unnest(if(list_count(categories) > 0, list_distinct(categories), [NULL])) AS category
    FROM answered_sends
    JOIN dim_lead USING (lead_key, slug)
    WHERE touch_number = 1 AND delivered
)
SELECT
    category, count(*) AS delivered, count(DISTINCT slug) AS leads, CAST(sum(humans) AS BIGINT) AS human_replies,
    human_replies / delivered AS reply_rate
FROM tagged
GROUP BY category
