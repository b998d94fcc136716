WITH streamed AS @stream_bar_upsert
SELECT * FROM (WITH daily_bars AS (SELECT * FROM streamed) SELECT * FROM @monthly_bars)
