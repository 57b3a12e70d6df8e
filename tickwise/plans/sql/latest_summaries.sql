-- The 15 newest stored summaries, newest first, ties broken by symbol then id.
SELECT CAST(row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS INTEGER) AS rank,
       id, symbol, window_start, avg_price_inr, total_volume_inr, trade_count
FROM summary_store
ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
LIMIT 15
