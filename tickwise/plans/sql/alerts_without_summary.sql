-- Stored alerts, replay copies counted once, that no summary window of their symbol covers.
WITH a AS (
  SELECT arg_min(id, (created_at, id)) AS id, symbol, alert_timestamp, trade_volume_inr, min(created_at) AS created_at
  FROM alert_store
  WHERE symbol IS NOT NULL AND alert_timestamp IS NOT NULL
  GROUP BY symbol, alert_timestamp, trade_price_inr, trade_volume_inr, volume_multiplier
)
SELECT a.* FROM a
WHERE NOT EXISTS (SELECT 1 FROM summary_store s WHERE s.symbol = a.symbol AND a.alert_timestamp BETWEEN s.window_start AND s.window_end)
