SELECT
    *,
    CASE WHEN trim(priority, ' ') SIMILAR TO '[+-]?\d+' THEN try_cast(priority AS INTEGER) END AS number,
    coalesce(priority, '') <> '' AND number IS NULL AS rejected
FROM address_status
