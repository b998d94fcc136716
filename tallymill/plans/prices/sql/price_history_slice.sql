SELECT * FROM daily_bars WHERE trade_date BETWEEN DATE '2024-11-28' AND DATE '2025-11-27'
