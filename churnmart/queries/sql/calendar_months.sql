-- uses: calendar_days
SELECT
    date_key,
    year(day)::INT AS year,
    month(day)::INT AS month,
    day AS first_day,
    last_day(day) AS last_day
FROM calendar_days
WHERE date_key = month_key
