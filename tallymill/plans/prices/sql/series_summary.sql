SELECT
    symbol,
    count(*) AS bar_count,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    max(high_price) AS highest_high,
    min(low_price) AS lowest_low,
    avg(volume) AS mean_volume,
    format('{:,}', round_even(mean_volume, 0)::BIGINT) AS mean_volume_text,
    6 * count(*) - count(open_price) - count(high_price) - count(low_price) - count(close_price)
        - count(volume) - count(rate) AS missing_values,
    count(*) - count(DISTINCT (open_price, high_price, low_price, close_price, volume, rate))
        AS repeated_bars
FROM (SELECT *, if(isnan(change_rate), NULL, change_rate) AS rate FROM daily_bars)
GROUP BY symbol
