-- Rupee trades of every good frame, any pair, at the fixed rate 87.0.
WITH f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
), t AS (
  SELECT landing_offset, json_type(doc) AS doc_type, json_type(doc, '$.s') AS s_type,
         json_type(doc, '$.p') AS p_type, json_type(doc, '$.q') AS q_type, json_type(doc, '$.E') AS e_type,
         json_extract_string(doc, '$.s') AS s, json_extract_string(doc, '$.p') AS p_txt,
         json_extract_string(doc, '$.q') AS q_txt, json_extract_string(doc, '$.E') AS e_txt
  FROM f
), v AS (
  SELECT landing_offset, s, e_type, e_txt,
         CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
              WHEN p_type = 'VARCHAR' AND regexp_full_match(p_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(p_txt) AS DOUBLE) END AS p,
         CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
              WHEN q_type = 'VARCHAR' AND regexp_full_match(q_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(q_txt) AS DOUBLE) END AS q
  FROM t
  WHERE doc_type = 'OBJECT' AND s_type = 'VARCHAR'
)
SELECT landing_offset, replace(lower(s), 'usdt', 'inr') AS symbol, p * 87.0 AS price_inr, q AS quantity,
       (p * q) * 87.0 AS volume_inr, TRY_CAST(e_txt AS BIGINT) AS timestamp
FROM v
WHERE isfinite(p) AND isfinite(q) AND e_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e_txt AS BIGINT) IS NOT NULL
