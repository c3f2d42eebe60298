SELECT
    slug, loaded_at AS changed_at, change,
    CASE WHEN change = 'changed' THEN array_to_string(
        list_filter(
            ['tier', 'contact_email', 'email_confidence', 'verify_result', 'status'],
            lambda name, i: old_values[i] IS DISTINCT FROM new_values[i]
        ),
        ','
    ) END AS changed_columns
FROM lead_events
WHERE change <> 'unchanged'
