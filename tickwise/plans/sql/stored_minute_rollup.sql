-- Compacted summaries rolled up per symbol and UTC minute of window start.
WITH c AS (
  SELECT DISTINCT symbol, window_start, window_end, total_volume_inr, avg_price_inr, trade_count
  FROM summary_store
  WHERE symbol IS NOT NULL AND window_start IS NOT NULL
)
SELECT symbol, date_trunc('minute', window_start) AS minute,
       CAST(sum(total_volume_inr) AS DECIMAL(28,2)) AS total_volume_inr,
       CAST(sum(trade_count) AS BIGINT) AS trade_count,
       CAST(sum(avg_price_inr * trade_count) FILTER (WHERE avg_price_inr IS NOT NULL) AS DOUBLE)
         / CAST(sum(trade_count) FILTER (WHERE avg_price_inr IS NOT NULL) AS DOUBLE) AS avg_price_inr,
       count(*) AS batches
FROM c
GROUP BY symbol, date_trunc('minute', window_start)
