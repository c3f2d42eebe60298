SELECT
    run AS loaded_at, count(*) FILTER (change = 'new') AS new_leads,
    count(*) FILTER (change = 'returned') AS returned, count(*) FILTER (change = 'changed') AS changed,
    count(*) FILTER (change = 'unchanged') AS unchanged, count(*) FILTER (change = 'removed') AS removed
FROM runs
LEFT JOIN lead_events ON loaded_at = run
GROUP BY run
