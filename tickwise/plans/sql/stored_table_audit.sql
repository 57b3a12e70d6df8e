-- Rows breaking each feed rule in the two stored tables, zero counts included.
WITH s AS (
  SELECT count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
         count(*) FILTER (WHERE length(symbol) > 20) AS long_symbol,
         count(*) FILTER (WHERE window_start IS NULL OR window_end IS NULL) AS null_time,
         count(*) FILTER (WHERE window_end < window_start) AS inverted_window,
         count(*) FILTER (WHERE trade_count IS NULL OR trade_count < 1) AS bad_count,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, window_start, window_end, total_volume_inr,
                                                    avg_price_inr, trade_count FROM summary_store)) AS replay
  FROM summary_store
), a AS (
  SELECT count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
         count(*) FILTER (WHERE length(symbol) > 20) AS long_symbol,
         count(*) FILTER (WHERE alert_timestamp IS NULL) AS null_time,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, alert_timestamp, trade_price_inr,
                                                    trade_volume_inr, volume_multiplier FROM alert_store)) AS replay
  FROM alert_store
)
SELECT 'summary_store' AS table_name, rule, CAST(rows AS BIGINT) AS rows
FROM s UNPIVOT (rows FOR rule IN (null_symbol, long_symbol, null_time, inverted_window, bad_count, replay))
UNION ALL
SELECT 'alert_store', rule, CAST(rows AS BIGINT)
FROM a UNPIVOT (rows FOR rule IN (null_symbol, long_symbol, null_time, replay))
