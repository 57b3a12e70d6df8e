-- The newest 10 of the 15 newest summaries with India-time labels and doubles.
WITH top AS (
  SELECT row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM summary_store
  ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 15
)
SELECT CAST(rank AS INTEGER) AS rank, id, upper(symbol) AS symbol_upper, left(upper(symbol), 1) AS symbol_initial,
       strftime(timezone('Asia/Kolkata', window_start), '%H:%M') AS window_start_label,
       CAST(avg_price_inr AS DOUBLE) AS avg_price_inr, CAST(total_volume_inr AS DOUBLE) AS total_volume_inr,
       trade_count
FROM top
WHERE rank <= 10
