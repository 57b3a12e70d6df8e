-- Rows and value of both stored tables per India day; days two or more before the latest are archived.
WITH stored AS (
  SELECT 'summary_store' AS table_name, CAST(created_at AT TIME ZONE 'Asia/Kolkata' AS DATE) AS day, total_volume_inr AS volume FROM summary_store
  UNION ALL
  SELECT 'alert_store', CAST(created_at AT TIME ZONE 'Asia/Kolkata' AS DATE), trade_volume_inr FROM alert_store
)
SELECT table_name, day, count(*) AS rows, CAST(sum(volume) AS DECIMAL(28, 2)) AS volume_inr,
       coalesce((SELECT max(day) FROM stored) - day >= 2, false) AS archived
FROM stored GROUP BY table_name, day
