WITH cells AS (
    SELECT
        unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'change_rate'])
            AS column_name,
        if(isnan(change_rate), NULL, change_rate) AS rate,
        unnest([open_price, high_price, low_price, close_price, volume, rate]) AS value
    FROM (SELECT 1)
    LEFT JOIN daily_bars ON true
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM cells
GROUP BY column_name
