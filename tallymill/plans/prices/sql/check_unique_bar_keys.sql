SELECT symbol, trade_date, count(*) AS row_count
FROM bar_updates
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, trade_date
HAVING count(*) > 1
