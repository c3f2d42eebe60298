WITH stored AS (
    SELECT reply_id, min(seen_at) AS stored_at FROM reply_upserts GROUP BY reply_id
)
SELECT
    run AS loaded_at, cutoff, count(reply_id) AS candidates,
    count(*) FILTER (stored_at = run) AS inserted,
    count(*) FILTER (stored_at < run AND received_on >= cutoff) AS replaced,
    count(reply_id) FILTER (stored_at IS NULL OR stored_at > run) AS missed,
    (SELECT count(*) FROM stored WHERE stored_at <= run) AS stored_rows
FROM reply_cutoffs
LEFT JOIN replies_by_viewpoint ON seen_at = run
LEFT JOIN stored USING (reply_id)
GROUP BY run, cutoff
