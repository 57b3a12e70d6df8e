-- Stored summaries overlapping another of the same symbol, replay copies not counted.
WITH r AS (
  SELECT * FROM summary_store
  WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
)
SELECT a.id, a.symbol, count(*) AS overlaps
FROM r a JOIN r b
  ON a.symbol = b.symbol AND a.id <> b.id
 AND b.window_start <= a.window_end AND a.window_start <= b.window_end
 AND NOT (a.window_start = b.window_start AND a.window_end = b.window_end
          AND a.total_volume_inr IS NOT DISTINCT FROM b.total_volume_inr
          AND a.avg_price_inr IS NOT DISTINCT FROM b.avg_price_inr
          AND a.trade_count IS NOT DISTINCT FROM b.trade_count)
GROUP BY a.id, a.symbol
