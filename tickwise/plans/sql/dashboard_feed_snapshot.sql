-- The live feed document: the 15 newest summaries oldest first and the 8 newest alerts newest first.
WITH s AS (
  SELECT row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM summary_store
  ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 15
), a AS (
  SELECT row_number() OVER (ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM alert_store
  ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 8
)
SELECT
  coalesce((SELECT list({'symbol': symbol,
                         'window_start': strftime(timezone('Asia/Kolkata', window_start), '%Y-%m-%d %H:%M:%S'),
                         'avg_price_inr': CAST(avg_price_inr AS DOUBLE),
                         'total_volume_inr': CAST(total_volume_inr AS DOUBLE),
                         'trade_count': trade_count,
                         'window_start_label': strftime(timezone('Asia/Kolkata', window_start), '%H:%M')}
                        ORDER BY rank DESC) FROM s), []) AS aggregates,
  coalesce((SELECT list({'symbol': symbol,
                         'alert_timestamp': strftime(timezone('Asia/Kolkata', alert_timestamp), '%H:%M:%S'),
                         'trade_price_inr': CAST(trade_price_inr AS DOUBLE),
                         'trade_volume_inr': CAST(trade_volume_inr AS DOUBLE),
                         'volume_multiplier': CAST(volume_multiplier AS DOUBLE)}
                        ORDER BY rank) FROM a), []) AS alerts
