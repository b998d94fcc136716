-- The date dimension.
SELECT
    moment::DATE AS date_id,
    year(moment)::INT AS year,
    month(moment)::INT AS month,
    day(moment)::INT AS day,
    quarter(moment)::INT AS quarter,
    (isodow(moment) - 1)::INT AS day_of_week,
    dayname(moment) AS day_name,
    isodow(moment) >= 6 AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (moment)
