WITH readings AS (
    SELECT
        loaded_at, field, raw, trim(coalesce(raw, ''), ' ') AS text,
        CASE field
            WHEN 'rating' THEN text SIMILAR TO '[+-]?\d+(\.\d+)?'
            WHEN 'reviews' THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'launched' THEN text SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}'
                AND year(try_strptime(text, '%B %d, %Y')) > 0
            ELSE text SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(text AS DATE)) > 0
        END IS TRUE AS readable
    FROM listings UNPIVOT INCLUDE NULLS (raw FOR field IN (rating, reviews, launched, verify_date))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY loaded_at, field, raw) AS copies FROM readings
)
SELECT
    loaded_at, field, count(*) FILTER (readable) AS parsed, count(*) FILTER (text = '') AS blank,
    count(*) - parsed - blank AS unreadable,
    first(raw ORDER BY copies DESC, raw) FILTER (NOT readable AND text <> '') AS commonest_unreadable
FROM counted
GROUP BY loaded_at, field
