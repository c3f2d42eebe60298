SELECT
    loaded_at, lower(trim(nullif(email, ''), ' ')) AS contact_email, number AS priority,
    nullif(status, '') AS status, nullif(slug, '') AS slug,
    nullif(app, '') AS app_name, nullif(source, '') AS email_source
FROM typed_status_rows
WHERE NOT rejected
