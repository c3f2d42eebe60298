-- A daily build takes the statuses from the file that it landed, which may be a copy from an earlier run.
SELECT seen_at AS loaded_at, status_load FROM viewpoints
