-- Each exchange trade (pair, trade id) once, at its first delivery, with its delivery count.
WITH f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, received_at,
         CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
), ids AS (
  SELECT landing_offset, received_at, json_extract_string(doc, '$.s') AS s,
         TRY_CAST(json_extract_string(doc, '$.t') AS BIGINT) AS t
  FROM f
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.s') = 'VARCHAR'
    AND json_type(doc, '$.t') IN ('BIGINT', 'UBIGINT')
)
SELECT s, t, arg_min(landing_offset, (received_at, landing_offset)) AS landing_offset,
       min(received_at) AS received_at, count(*) AS deliveries
FROM ids
WHERE t IS NOT NULL
GROUP BY s, t
