-- Runs of exchange trade ids missing per pair.
WITH f AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS doc FROM tick_feed
), ids AS (
  SELECT DISTINCT json_extract_string(doc, '$.s') AS s, TRY_CAST(json_extract_string(doc, '$.t') AS BIGINT) AS t
  FROM f
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.s') = 'VARCHAR'
    AND json_type(doc, '$.t') IN ('BIGINT', 'UBIGINT')
), nxt AS (
  SELECT s, t AS after_t, lead(t) OVER (PARTITION BY s ORDER BY t) AS before_t FROM ids WHERE t IS NOT NULL
)
SELECT s, after_t, before_t, before_t - after_t - 1 AS missing
FROM nxt
WHERE before_t > after_t + 1
