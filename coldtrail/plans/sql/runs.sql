SELECT run, lag(run) OVER (ORDER BY run) AS previous_run, row_number() OVER (ORDER BY run DESC) AS age
FROM (SELECT DISTINCT loaded_at AS run FROM listings)
