-- Alerts in the stored column types; rows the table would refuse are left out.
WITH r AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, batch_id, broker_time, TRY(decode(value)) AS txt
  FROM trade_messages WHERE topic = 'raw_crypto_trades'
), m AS (
  -- bare NaN / Infinity values become strings starting with an escaped NUL, which JSON text cannot hold raw
  SELECT *, regexp_replace(txt, ':(\s*)(-?(NaN|Infinity))(\s*[,}\]])', ':\1"\\u0000\2"\4', 'g') AS doc
  FROM r
), j AS (
  SELECT *, coalesce(json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
                     AND rtrim(txt) LIKE '%}', false) AS is_object
  FROM m
), f AS (
  SELECT msg_offset, batch_id, broker_time, is_object, CASE WHEN is_object THEN doc END AS d FROM j
), typed AS (
  SELECT msg_offset, batch_id, broker_time, is_object,
         CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' AND NOT starts_with(json_extract_string(d, '$.symbol'), chr(0))
              THEN json_extract_string(d, '$.symbol') END AS symbol,
         CASE WHEN json_type(d, '$.price_inr') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(d, '$.price_inr') AS DOUBLE)
              WHEN starts_with(json_extract_string(d, '$.price_inr'), chr(0))
                THEN TRY_CAST(substr(json_extract_string(d, '$.price_inr'), 2) AS DOUBLE) END AS price_inr,
         CASE WHEN json_type(d, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(d, '$.quantity') AS DOUBLE)
              WHEN starts_with(json_extract_string(d, '$.quantity'), chr(0))
                THEN TRY_CAST(substr(json_extract_string(d, '$.quantity'), 2) AS DOUBLE) END AS quantity,
         CASE WHEN json_type(d, '$.volume_inr') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(d, '$.volume_inr') AS DOUBLE)
              WHEN starts_with(json_extract_string(d, '$.volume_inr'), chr(0))
                THEN TRY_CAST(substr(json_extract_string(d, '$.volume_inr'), 2) AS DOUBLE) END AS volume_inr,
         CASE WHEN json_type(d, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(d, '$.timestamp') AS BIGINT) END AS timestamp
  FROM f
), trades AS (
  SELECT msg_offset, batch_id, broker_time, symbol, price_inr, quantity, volume_inr, timestamp,
         date_trunc('second', make_timestamp(timestamp * 1000)) AS trade_time
  FROM typed
), alerts AS (
  SELECT batch_id, msg_offset, symbol, trade_time AS alert_timestamp, price_inr AS trade_price_inr,
         volume_inr AS trade_volume_inr, coalesce(TRY_CAST(TRY_CAST(TRY_CAST(volume_inr / 180000.0 AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE), volume_inr / 180000.0) AS volume_multiplier
  FROM trades WHERE volume_inr > 180000
), summaries AS (
  SELECT batch_id, symbol, min(trade_time) AS window_start, max(trade_time) AS window_end,
         sum(volume_inr) AS total_volume_inr, avg(price_inr) AS avg_price_inr, count(*) AS trade_count
  FROM trades GROUP BY batch_id, symbol
), alert_checks AS (
  SELECT *, CASE
      WHEN symbol IS NULL OR length(symbol) > 20 THEN 'symbol'
      WHEN alert_timestamp IS NULL THEN 'time'
      WHEN NOT coalesce(isfinite(trade_price_inr) AND isfinite(trade_volume_inr), false) THEN 'amount'
      WHEN TRY_CAST(TRY_CAST(trade_price_inr AS VARCHAR) AS DECIMAL(18,2)) IS NULL OR TRY_CAST(TRY_CAST(trade_volume_inr AS VARCHAR) AS DECIMAL(18,2)) IS NULL
        OR NOT coalesce(isfinite(volume_multiplier), false)
        OR TRY_CAST(TRY_CAST(volume_multiplier AS VARCHAR) AS DECIMAL(5,2)) IS NULL THEN 'range' END AS reason
  FROM alerts
), summary_checks AS (
  SELECT *, CASE
      WHEN symbol IS NULL OR length(symbol) > 20 THEN 'symbol'
      WHEN NOT coalesce(isfinite(total_volume_inr) AND isfinite(avg_price_inr), false) THEN 'amount'
      WHEN TRY_CAST(TRY_CAST(total_volume_inr AS VARCHAR) AS DECIMAL(18,2)) IS NULL OR TRY_CAST(TRY_CAST(avg_price_inr AS VARCHAR) AS DECIMAL(18,2)) IS NULL
        THEN 'range' END AS reason
  FROM summaries
)
SELECT msg_offset, symbol, alert_timestamp, CAST(CAST(trade_price_inr AS VARCHAR) AS DECIMAL(18,2)) AS trade_price_inr,
       CAST(CAST(trade_volume_inr AS VARCHAR) AS DECIMAL(18,2)) AS trade_volume_inr,
       CAST(CAST(volume_multiplier AS VARCHAR) AS DECIMAL(5,2)) AS volume_multiplier
FROM alert_checks WHERE reason IS NULL
