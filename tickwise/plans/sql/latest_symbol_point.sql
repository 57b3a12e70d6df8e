-- The newest btcinr point among the 15 newest summaries, or no row.
WITH top AS (
  SELECT row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM summary_store
  ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 15
)
SELECT 'btcinr' AS symbol, strftime(timezone('Asia/Kolkata', window_start), '%H:%M') AS window_start_label,
       CAST(avg_price_inr AS DOUBLE) AS avg_price_inr
FROM top
WHERE symbol = 'btcinr'
ORDER BY rank
LIMIT 1
