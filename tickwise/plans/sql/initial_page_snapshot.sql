-- The 10 newest summaries and 5 newest alerts shown on first page load.
(SELECT 'summary' AS kind,
        CAST(row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS INTEGER) AS rank,
        id, symbol, window_start AS event_time
 FROM summary_store
 ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
 LIMIT 10)
UNION ALL
(SELECT 'alert' AS kind,
        CAST(row_number() OVER (ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id) AS INTEGER) AS rank,
        id, symbol, alert_timestamp AS event_time
 FROM alert_store
 ORDER BY alert_timestamp DESC NULLS LAST, symbol ASC NULLS LAST, id
 LIMIT 5)
