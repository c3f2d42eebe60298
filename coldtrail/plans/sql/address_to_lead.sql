SELECT * EXCLUDE (seen_at) FROM address_leads_by_viewpoint WHERE isinf(seen_at)
