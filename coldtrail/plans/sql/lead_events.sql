-- What each run did to each lead, found by comparing the run's load with the one before.
WITH states AS (
    SELECT loaded_at, slug, [tier, contact_email, email_confidence, verify_result, status] AS tracked
    FROM leads_with_status
), carried AS (
    SELECT run AS loaded_at, slug, tracked FROM states JOIN runs ON previous_run = loaded_at
)
SELECT
    slug, loaded_at, old.tracked AS old_values, new.tracked AS new_values,
    CASE
        WHEN new.tracked IS NULL THEN 'removed'
        WHEN loaded_at = min(loaded_at) OVER (PARTITION BY slug) THEN 'new'
        WHEN old.tracked IS NULL THEN 'returned'
        WHEN old.tracked IS DISTINCT FROM new.tracked THEN 'changed'
        ELSE 'unchanged'
    END AS change
FROM states AS new
FULL JOIN carried AS old USING (slug, loaded_at)
