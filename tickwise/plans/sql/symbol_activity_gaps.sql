-- Gaps of over a minute between a pair's events in which other pairs had events.
WITH f AS (
  SELECT DISTINCT ON (landing_offset) landing_offset, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM tick_feed
), t AS (
  SELECT landing_offset, json_type(doc) AS doc_type, json_type(doc, '$.s') AS s_type,
         json_type(doc, '$.p') AS p_type, json_type(doc, '$.q') AS q_type, json_type(doc, '$.E') AS e_type,
         json_extract_string(doc, '$.p') AS p_txt, json_extract_string(doc, '$.q') AS q_txt,
         json_extract_string(doc, '$.E') AS e_txt, json_extract_string(doc, '$.s') AS s_txt
  FROM f
), good AS (
  SELECT landing_offset, s_txt AS s, TRY_CAST(trim(p_txt) AS DOUBLE) AS p, TRY_CAST(trim(q_txt) AS DOUBLE) AS q, TRY_CAST(e_txt AS BIGINT) AS e
  FROM t
  WHERE doc_type = 'OBJECT' AND s_type = 'VARCHAR' AND e_type IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(e_txt AS BIGINT) IS NOT NULL
    AND isfinite(CASE WHEN p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_txt AS DOUBLE)
                      WHEN p_type = 'VARCHAR' AND regexp_full_match(p_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(p_txt) AS DOUBLE) END)
    AND isfinite(CASE WHEN q_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(q_txt AS DOUBLE)
                      WHEN q_type = 'VARCHAR' AND regexp_full_match(q_txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      THEN TRY_CAST(trim(q_txt) AS DOUBLE) END)
), ev AS (
  SELECT DISTINCT lower(s) AS pair, e FROM good
), n AS (
  SELECT pair, e AS last_event, lead(e) OVER (PARTITION BY pair ORDER BY e) AS next_event, max(e) OVER () AS feed_end FROM ev
), g AS (
  SELECT *, coalesce(next_event, feed_end) - last_event AS silent_ms FROM n WHERE coalesce(next_event, feed_end) - last_event > 60000
)
SELECT g.pair, last_event, next_event, silent_ms, count(*) AS other_events
FROM g JOIN ev ON ev.pair <> g.pair AND ev.e > last_event AND (next_event IS NULL OR ev.e < next_event)
GROUP BY ALL
