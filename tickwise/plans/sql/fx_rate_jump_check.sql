-- Accepted INR rates that moved more than 2% from the previous accepted rate.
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
  SELECT row_number() OVER (ORDER BY requested_at, fetch_id) AS i, fetch_id, epoch_us(requested_at) AS at_us,
         requested_at, rate
  FROM v
  WHERE status_code BETWEEN 200 AND 299 AND isfinite(rate) AND rate > 0
), walk(i, held, taken) AS (
  SELECT i, at_us, true FROM ok WHERE i = 1
  UNION ALL
  SELECT ok.i,
         CASE WHEN ok.at_us > walk.held + 3600000000 THEN ok.at_us ELSE walk.held END,
         ok.at_us > walk.held + 3600000000
  FROM walk JOIN ok ON ok.i = walk.i + 1
), accepted AS (
  SELECT ok.fetch_id, ok.requested_at AS valid_from, ok.rate,
         lag(ok.rate) OVER (ORDER BY ok.requested_at, ok.fetch_id) AS previous_rate
  FROM walk JOIN ok USING (i)
  WHERE taken
)
SELECT fetch_id, valid_from, rate, previous_rate, (rate - previous_rate) / previous_rate AS change
FROM accepted
WHERE abs((rate - previous_rate) / previous_rate) > 0.02
