SELECT
    range::DATE AS day,
    strftime(range, '%Y%m%d')::INT AS date_key,
    strftime(range, '%Y%m01')::INT AS month_key
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
