-- Every usable currency rate of every successful FX document.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_at, status_code,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM fx_documents
), ok AS (
  SELECT fetch_id, requested_at, json_extract(doc, '$.rates') AS rates
  FROM d
  WHERE status_code BETWEEN 200 AND 299 AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.rates') = 'OBJECT'
), kv AS (
  SELECT fetch_id, requested_at, k AS currency, json_extract(rates, '$."' || k || '"') AS v
  FROM ok, unnest(json_keys(rates)) AS u(k)
), typed AS (
  SELECT fetch_id, requested_at, currency,
         CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (json_type(v) = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(v, '$'),
                                          '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))
              THEN TRY_CAST(trim(json_extract_string(v, '$')) AS DOUBLE) END AS rate
  FROM kv
)
SELECT fetch_id, requested_at, currency, rate
FROM typed
WHERE isfinite(rate) AND rate > 0
