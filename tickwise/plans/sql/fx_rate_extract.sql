-- Each fetch attempt as an INR rate observation; the rate is null unless the fetch succeeded.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_at, status_code,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM fx_documents
), v AS (
  SELECT fetch_id, requested_at, status_code,
         CASE WHEN json_type(doc) = 'OBJECT'
               AND (json_type(doc, '$.rates.INR') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR (json_type(doc, '$.rates.INR') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(doc, '$.rates.INR'),
                                              '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
              THEN TRY_CAST(trim(json_extract_string(doc, '$.rates.INR')) AS DOUBLE) END AS rate
  FROM d
)
SELECT fetch_id, 'INR' AS currency, requested_at AS observed_at,
       CASE WHEN status_code BETWEEN 200 AND 299 AND isfinite(rate) AND rate > 0 THEN rate END AS rate
FROM v
