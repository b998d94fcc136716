WITH verdicts AS (
    SELECT
        symbol,
        trade_date,
        high_price < low_price AS high_below_low,
        close_price > high_price OR close_price < low_price AS close_out_of_range,
        open_price > high_price OR open_price < low_price AS open_out_of_range,
        volume <= 0 AS volume_not_positive,
        open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0 AS negative_price
    FROM daily_bars
)
SELECT symbol, trade_date, rule_name
FROM verdicts UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (symbol, trade_date))))
WHERE is_broken
