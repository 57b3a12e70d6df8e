-- One-minute candles without holes; each exchange trade counts once.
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
         json_extract_string(doc, '$.E') AS e_txt, json_extract_string(doc, '$.s') AS s
  FROM f
), good AS (
  SELECT landing_offset, TRY_CAST(e_txt AS BIGINT) AS e, s,
         CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
              ELSE TRY_CAST(trim(p_txt) AS DOUBLE) END AS p,
         CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
              ELSE TRY_CAST(trim(q_txt) AS DOUBLE) END AS q
  FROM t
  WHERE doc_type = 'OBJECT' AND s_type = 'VARCHAR' AND e_type IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(e_txt AS BIGINT) IS NOT NULL
    AND isfinite(CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
                      WHEN p_type = 'VARCHAR' AND regexp_full_match(p_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(p_txt) AS DOUBLE) END)
    AND isfinite(CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
                      WHEN q_type = 'VARCHAR' AND regexp_full_match(q_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(q_txt) AS DOUBLE) END)
), trades AS (
  SELECT g.landing_offset, replace(lower(g.s), 'usdt', 'inr') AS symbol, g.p * coalesce(r.rate, 87.0) AS price_inr,
         g.q AS quantity, (g.p * g.q) * coalesce(r.rate, 87.0) AS volume_inr, g.e AS timestamp,
         date_trunc('second', make_timestamp(g.e * 1000)) AS trade_time, coalesce(r.rate, 87.0) AS fx_rate
  FROM good g ASOF LEFT JOIN rates r ON g.e * 1000 >= r.at_us
  WHERE lower(g.s) IN ('btcusdt', 'ethusdt', 'usdttry')
), ids AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, received_at, json_extract_string(doc, '$.s') AS s,
         CASE WHEN json_type(doc, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.t') AS BIGINT) END AS t,
         CASE WHEN json_type(doc, '$.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.T') AS BIGINT) END AS traded_ms,
         CASE WHEN json_type(doc, '$.m') = 'BOOLEAN' THEN CAST(json_extract_string(doc, '$.m') AS BOOLEAN) END AS sold
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM tick_feed)
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.s') = 'VARCHAR'
), firsts AS (
  SELECT arg_min(landing_offset, (received_at, landing_offset)) AS landing_offset FROM ids WHERE t IS NOT NULL GROUP BY s, t
), once AS (
  SELECT trades.*, ids.t, ids.traded_ms, ids.sold FROM trades JOIN firsts USING (landing_offset) JOIN ids USING (landing_offset)
), traded AS (
  SELECT symbol, time_bucket(INTERVAL 1 MINUTE, trade_time) AS start,
         arg_min(price_inr, (timestamp, t, landing_offset)) AS open_inr, max(price_inr) AS high_inr, min(price_inr) AS low_inr,
         arg_max(price_inr, (timestamp, t, landing_offset)) AS close_inr, sum(volume_inr) AS volume_inr,
         coalesce(sum(volume_inr) FILTER (NOT sold), 0) AS buy_volume_inr, coalesce(sum(volume_inr) FILTER (sold), 0) AS sell_volume_inr, count(*) AS trade_count
  FROM once WHERE trade_time IS NOT NULL GROUP BY ALL
), following AS (
  SELECT *, lead(start) OVER (PARTITION BY symbol ORDER BY start) AS after FROM traded
)
SELECT symbol, start AS window_start, open_inr, high_inr, low_inr, close_inr, volume_inr, buy_volume_inr, sell_volume_inr, trade_count FROM following
UNION ALL
SELECT symbol, unnest(generate_series(start + INTERVAL 1 MINUTE, after - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)), close_inr, close_inr, close_inr, close_inr, 0, 0, 0, 0
FROM following WHERE after <= start + INTERVAL 24 HOUR
