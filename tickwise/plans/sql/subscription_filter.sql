-- Frames whose pair, lower-cased and untrimmed, is btcusdt, ethusdt or usdttry.
WITH f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
)
SELECT landing_offset, json_extract_string(doc, '$.s') AS s
FROM f
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.s') = 'VARCHAR'
  AND lower(json_extract_string(doc, '$.s')) IN ('btcusdt', 'ethusdt', 'usdttry')
