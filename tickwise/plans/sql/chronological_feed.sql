-- The 15 newest stored summaries in chart order, oldest first.
WITH top AS (
  SELECT row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id) AS rank, *
  FROM summary_store
  ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, id
  LIMIT 15
)
SELECT CAST(count(*) OVER () + 1 - rank AS INTEGER) AS position,
       id, symbol, window_start, avg_price_inr, total_volume_inr, trade_count
FROM top
