SELECT
    loaded_at, slug, name, developer, url AS listing_url, website,
    CASE WHEN trim(rating, ' ') SIMILAR TO '[+-]?\d+(\.\d+)?' THEN try_cast(rating AS DOUBLE) END AS rating,
    CASE WHEN trim(reviews, ' ') SIMILAR TO '[+-]?\d+' THEN try_cast(reviews AS INTEGER) END AS review_count,
    price,
    CASE WHEN trim(launched, ' ') SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' AND launched NOT LIKE '%0000%'
        THEN CAST(try_strptime(trim(launched, ' '), '%B %d, %Y') AS DATE) END AS launched_on,
    cust_data AS customer_data_declared, store_data AS store_data_declared,
    pcd AS declares_protected_customer_data,
    categories, array_length(categories) AS category_count,
    ai = 'yes' AS has_ai_signal, pre AS prequalify_tier, tier,
    nullif(lower(trim(contact_email, ' ')), '') AS contact_email,
    nullif(regexp_extract(email_confidence, '^[^ ]*'), '') AS email_confidence,
    nullif(email_source, '') AS email_source,
    verify_result, verify_quality,
    CASE WHEN trim(verify_date, ' ') SIMILAR TO '\d{4}-\d\d-\d\d' AND verify_date NOT LIKE '%0000%'
        THEN try_cast(verify_date AS DATE) END AS verified_on
FROM listings
