-- Every good frame (any pair) with the accepted rate in force at its event time, or 87.0 before the first.
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_at, status_code, CASE WHEN json_valid(body) THEN body END AS doc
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
), ok AS (
  SELECT row_number() OVER (ORDER BY requested_at, fetch_id) AS i, fetch_id, epoch_us(requested_at) AS at_us, rate
  FROM v
  WHERE status_code BETWEEN 200 AND 299 AND isfinite(rate) AND rate > 0
), walk(i, held, taken) AS (
  SELECT i, at_us, true FROM ok WHERE i = 1
  UNION ALL
  SELECT ok.i,
         CASE WHEN ok.at_us > walk.held + 3600000000 THEN ok.at_us ELSE walk.held END,
         ok.at_us > walk.held + 3600000000
  FROM walk JOIN ok ON ok.i = walk.i + 1
), rates AS (
  SELECT ok.fetch_id, ok.at_us, ok.rate FROM walk JOIN ok USING (i) WHERE taken
), f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
), t AS (
  SELECT landing_offset, json_type(doc) AS doc_type, json_type(doc, '$.s') AS s_type,
         json_type(doc, '$.p') AS p_type, json_type(doc, '$.q') AS q_type, json_type(doc, '$.E') AS e_type,
         json_extract_string(doc, '$.p') AS p_txt, json_extract_string(doc, '$.q') AS q_txt,
         json_extract_string(doc, '$.E') AS e_txt
  FROM f
), good AS (
  SELECT landing_offset, TRY_CAST(e_txt AS BIGINT) AS e
  FROM t
  WHERE doc_type = 'OBJECT' AND s_type = 'VARCHAR' AND e_type IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(e_txt AS BIGINT) IS NOT NULL
    AND isfinite(CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
                      WHEN p_type = 'VARCHAR' AND regexp_full_match(p_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(p_txt) AS DOUBLE) END)
    AND isfinite(CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
                      WHEN q_type = 'VARCHAR' AND regexp_full_match(q_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(q_txt) AS DOUBLE) END)
)
SELECT g.landing_offset, make_timestamp(g.e * 1000) AS event_time, coalesce(r.rate, 87.0) AS fx_rate,
       r.fetch_id AS rate_fetch_id
FROM good g ASOF LEFT JOIN rates r ON g.e * 1000 >= r.at_us
