WITH versions AS (
    SELECT * FROM daily_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_rate)
    FROM @landed_bars
    QUALIFY bool_and(has_prices) OVER (PARTITION BY arrival_id)
)
SELECT
    symbol,
    trade_date,
    open_price,
    high_price,
    low_price,
    close_price,
    volume,
    max(change_rate) OVER (PARTITION BY symbol, trade_date) AS change_rate
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY landed_at DESC NULLS LAST, arrival_id DESC, record_no DESC
) = 1
