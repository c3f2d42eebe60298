SELECT * REPLACE (
    nullif(campaign_name, '') AS campaign_name, nullif(variant, '') AS variant,
    nullif(call_to_action, '') AS call_to_action, nullif(description, '') AS description
)
FROM campaigns
