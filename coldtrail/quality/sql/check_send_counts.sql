SELECT (SELECT count(*) FROM fact_sends) AS fact_rows, count(*) AS staging_rows
FROM stg_sends
HAVING staging_rows <> (SELECT count(*) FROM fact_sends)
