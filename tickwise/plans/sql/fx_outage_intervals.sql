-- Runs of consecutive failed FX fetches and the next successful fetch.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_at, status_code,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.rates.INR') AS DOUBLE)
         END AS rate
  FROM fx_documents
), a AS (
  SELECT fetch_id, requested_at,
         coalesce(status_code BETWEEN 200 AND 299 AND isfinite(rate) AND rate > 0, false) AS ok
  FROM d
), runs AS (
  SELECT *, sum(CAST(ok AS INTEGER)) OVER (ORDER BY requested_at, fetch_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM a
)
SELECT arg_min(f.fetch_id, (f.requested_at, f.fetch_id)) AS first_fetch_id, min(f.requested_at) AS first_failed_at,
       max(f.requested_at) AS last_failed_at, count(*) AS attempts,
       (SELECT min(s.requested_at) FROM runs s WHERE s.ok AND s.run = f.run + 1) AS recovered_at
FROM runs f
WHERE NOT f.ok
GROUP BY f.run
