SELECT
    symbol,
    kind,
    row_number() OVER (PARTITION BY symbol, kind ORDER BY severity DESC, trade_date)::INT AS place,
    trade_date,
    severity
FROM @bar_findings
WHERE kind <> 'violation'
QUALIFY place <= CASE WHEN kind IN ('rise', 'fall') THEN 3 ELSE 5 END
