SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, change_rate
FROM (
    SELECT * FROM daily_bars
    UNION ALL BY NAME
    SELECT * FROM @landed_bars WHERE has_prices AND has_rate
)
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY landed_at DESC NULLS LAST, arrival_id DESC, record_no DESC
) = 1
