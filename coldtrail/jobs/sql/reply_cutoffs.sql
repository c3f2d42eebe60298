SELECT run, (SELECT max(received_on) FROM replies_by_viewpoint WHERE seen_at < run) - 14 AS cutoff
FROM runs
