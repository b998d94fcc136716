-- Every broken rule and every anomaly of every bar.
SELECT symbol, trade_date, direction AS kind, abs(change_rate) AS severity FROM @sharp_moves
UNION ALL
SELECT symbol, trade_date, 'volume', volume FROM @volume_spikes
UNION ALL
SELECT symbol, trade_date, 'range', price_range_pct FROM @wide_range_bars
UNION ALL
SELECT symbol, trade_date, 'violation', NULL FROM @bar_rule_violations
