SELECT
    DATE '2026-06-01' + CAST(n AS INTEGER) AS date_day,
    date_day - CAST(isodow(date_day) - 1 AS INTEGER) AS week_start,
    isoyear(date_day) AS iso_year, weekofyear(date_day) AS iso_week,
    strftime(date_day, '%G-W%V') AS iso_week_label,
    make_date(year(date_day), month(date_day), 1) AS month_start, year(date_day) AS year,
    strftime(date_day, '%A') AS day_name, isodow(date_day) > 5 AS is_weekend
FROM range(579) AS days(n)
