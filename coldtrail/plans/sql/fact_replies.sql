SELECT * EXCLUDE (seen_at) FROM replies_by_viewpoint WHERE isinf(seen_at)
