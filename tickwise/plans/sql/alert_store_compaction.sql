-- One row per group of alert copies; acknowledged if any copy is.
SELECT arg_min(id, (created_at, id)) AS id, symbol, alert_timestamp, trade_price_inr, trade_volume_inr,
       volume_multiplier, bool_or(is_acknowledged) AS is_acknowledged, min(created_at) AS created_at,
       count(*) AS copies
FROM alert_store
GROUP BY symbol, alert_timestamp, trade_price_inr, trade_volume_inr, volume_multiplier
