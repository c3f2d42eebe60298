WITH openers AS (
    SELECT * FROM answered_sends JOIN dim_lead USING (lead_key, slug) WHERE touch_number = 1
)
SELECT
    attribute, value, count(*) AS first_touches, count(*) FILTER (NOT delivered) AS bounced,
    count(*) FILTER (delivered AND humans > 0) AS answered,
    count(*) FILTER (NOT delivered) / count(*) AS bounce_rate,
    answered / nullif(count(*) FILTER (delivered), 0) AS answer_rate
FROM openers UNPIVOT INCLUDE NULLS (
    value FOR attribute IN (tier, email_confidence, verify_result, declares_protected_customer_data)
)
GROUP BY attribute, value
