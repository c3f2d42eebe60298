SELECT * EXCLUDE (seen_at) FROM replies_by_viewpoint WHERE seen_at = (SELECT run FROM previous_run)
