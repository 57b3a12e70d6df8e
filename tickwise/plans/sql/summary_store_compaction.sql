-- One row per group of replay copies: the earliest insert, and the group size.
SELECT arg_min(id, (created_at, id)) AS id, symbol, window_start, window_end, total_volume_inr, avg_price_inr,
       trade_count, min(created_at) AS created_at, count(*) AS copies
FROM summary_store
GROUP BY symbol, window_start, window_end, total_volume_inr, avg_price_inr, trade_count
