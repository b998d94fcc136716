SELECT * EXCLUDE (update_id, received_at)
FROM (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM bar_updates)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY received_at DESC NULLS LAST, update_id DESC
) = 1
