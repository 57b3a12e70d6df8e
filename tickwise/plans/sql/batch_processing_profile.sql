-- Times of each micro-batch's last run, and the time since the batch before it started.
WITH last_runs AS (
  SELECT batch_id, count(DISTINCT run_id) AS runs, max(run_id) AS run_id FROM batch_runs GROUP BY batch_id
), timed AS (
  SELECT DISTINCT l.batch_id, l.runs, r.started_at, r.finished_at,
         (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_seconds
  FROM last_runs l JOIN batch_runs r USING (batch_id, run_id)
)
SELECT *, (epoch_us(started_at) - epoch_us(lag(started_at) OVER (ORDER BY batch_id))) / 1e6 AS interval_seconds,
       duration_seconds > 60 AS over_cadence
FROM timed
