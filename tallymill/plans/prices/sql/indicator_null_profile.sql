WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @price_indicators)
SELECT column_name, row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
