-- Distinct landed frames that cannot become trades, counted by the first reason they fail.
WITH f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
), t AS (
  SELECT landing_offset, doc,
         json_type(doc) AS doc_type,
         json_type(doc, '$.s') AS s_type, json_type(doc, '$.p') AS p_type,
         json_type(doc, '$.q') AS q_type, json_type(doc, '$.E') AS e_type,
         json_extract_string(doc, '$.p') AS p_txt, json_extract_string(doc, '$.q') AS q_txt
  FROM f
), v AS (
  SELECT *,
         CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
              WHEN p_type = 'VARCHAR' AND regexp_full_match(p_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(p_txt) AS DOUBLE) END AS p_val,
         CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
              WHEN q_type = 'VARCHAR' AND regexp_full_match(q_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(q_txt) AS DOUBLE) END AS q_val
  FROM t
), r AS (
  SELECT CASE
           WHEN doc IS NULL OR doc_type <> 'OBJECT' THEN 'not_object'
           WHEN s_type IS NULL OR s_type = 'NULL' OR p_type IS NULL OR p_type = 'NULL'
             OR q_type IS NULL OR q_type = 'NULL' OR e_type IS NULL OR e_type = 'NULL' THEN 'missing_field'
           WHEN s_type <> 'VARCHAR' THEN 'bad_symbol'
           WHEN NOT coalesce(isfinite(p_val) AND isfinite(q_val), false) THEN 'bad_number'
           WHEN e_type NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(doc, '$.E') AS BIGINT) IS NULL
             THEN 'bad_time'
         END AS reason
  FROM v
)
SELECT reason, count(*) AS frames FROM r WHERE reason IS NOT NULL GROUP BY reason
