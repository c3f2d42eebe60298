SELECT * EXCLUDE (seen_at) FROM sends_by_viewpoint WHERE isinf(seen_at)
