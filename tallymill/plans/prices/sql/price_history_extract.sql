SELECT * REPLACE (if(isnan(change_rate), NULL, change_rate) AS change_rate) FROM @price_history_slice
