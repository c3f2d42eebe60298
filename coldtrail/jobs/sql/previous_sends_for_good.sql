-- The previous run's send fact, as if no build had followed it.
SELECT TIMESTAMP 'infinity' AS seen_at, * FROM previous_fact_sends
