-- The load of the status file that gives each load of leads its statuses: the one of the same time.
SELECT run AS loaded_at, run AS status_load FROM runs
