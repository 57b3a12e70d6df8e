-- The 8 newest stored alerts by alert time, ties broken by symbol then id.
SELECT CAST(row_number() OVER (ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id) AS INTEGER) AS rank,
       id, symbol, alert_timestamp, trade_price_inr, trade_volume_inr, volume_multiplier
FROM alert_store
ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id
LIMIT 8
