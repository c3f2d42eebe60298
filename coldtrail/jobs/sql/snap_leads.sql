SELECT slug, tier, contact_email, email_confidence, verify_result, status, valid_from, valid_to
FROM dim_lead
