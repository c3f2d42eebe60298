-- The rows that each run writes to the reply fact.
SELECT r.*
FROM replies_by_viewpoint AS r
JOIN reply_cutoffs ON run = seen_at
WHERE cutoff IS NULL OR received_on >= cutoff
