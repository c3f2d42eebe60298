SELECT * EXCLUDE (seen_at) FROM sends_by_viewpoint WHERE seen_at = (SELECT run FROM previous_run)
