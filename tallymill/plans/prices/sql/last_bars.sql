SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS bar_no
FROM (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 5
)
