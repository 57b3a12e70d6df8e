-- Each symbol's day in India time, replay copies counted once.
WITH s AS (
  SELECT arg_min(id, (created_at, id)) AS id, symbol, window_start, total_volume_inr, avg_price_inr, trade_count
  FROM summary_store
  WHERE symbol IS NOT NULL AND window_start IS NOT NULL
  GROUP BY symbol, window_start, window_end, total_volume_inr, avg_price_inr, trade_count
), a AS (
  SELECT symbol, alert_timestamp, trade_volume_inr
  FROM alert_store
  WHERE symbol IS NOT NULL AND alert_timestamp IS NOT NULL
  GROUP BY symbol, alert_timestamp, trade_price_inr, trade_volume_inr, volume_multiplier
), sd AS (
  SELECT symbol, CAST(epoch_ms(CAST(epoch_ms(window_start) + 19800000 AS BIGINT)) AS DATE) AS day,
         arg_min(avg_price_inr, (window_start, id)) FILTER (avg_price_inr IS NOT NULL) AS open_price,
         max(avg_price_inr) AS high_price, min(avg_price_inr) AS low_price,
         arg_max(avg_price_inr, (window_start, id)) FILTER (avg_price_inr IS NOT NULL) AS close_price,
         sum(total_volume_inr) AS total_volume_inr, sum(trade_count) AS trade_count
  FROM s GROUP BY ALL
), ad AS (
  SELECT symbol, CAST(epoch_ms(CAST(epoch_ms(alert_timestamp) + 19800000 AS BIGINT)) AS DATE) AS day,
         count(*) AS alert_count, sum(trade_volume_inr) AS alert_volume_inr, max(trade_volume_inr) AS largest_alert_inr
  FROM a GROUP BY ALL
)
SELECT symbol, day, open_price, high_price, low_price, close_price, coalesce(total_volume_inr, 0) AS total_volume_inr,
       coalesce(trade_count, 0) AS trade_count, coalesce(alert_count, 0) AS alert_count,
       coalesce(alert_volume_inr, 0) AS alert_volume_inr, largest_alert_inr
FROM sd FULL JOIN ad USING (symbol, day)
