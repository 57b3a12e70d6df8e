-- btcinr points among the 15 newest summaries (filtered after the limit), oldest first.
WITH top AS (
  SELECT row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM summary_store
  ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 15
)
SELECT CAST(row_number() OVER (ORDER BY rank DESC) AS INTEGER) AS position,
       strftime(timezone('Asia/Kolkata', window_start), '%H:%M') AS window_start_label,
       CAST(avg_price_inr AS DOUBLE) AS avg_price_inr
FROM top
WHERE symbol = 'btcinr'
