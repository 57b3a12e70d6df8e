-- Alerts raised, summary rows produced and records, per batch.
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
)
SELECT batch_id, count(*) FILTER (WHERE volume_inr > 180000) AS alert_count,
       count(DISTINCT coalesce(symbol, chr(1) || 'null')) AS summary_count, count(*) AS trade_count
FROM trades GROUP BY batch_id
