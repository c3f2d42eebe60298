-- The run before the newest, or the only one.
SELECT min(run) AS run FROM runs WHERE age <= 2
