-- Size and arrival span of each micro-batch of the trade topic.
WITH r AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, batch_id, broker_time
  FROM trade_messages WHERE topic = 'raw_crypto_trades'
)
SELECT batch_id, count(*) AS records, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6 AS span_seconds,
       CASE WHEN max(broker_time) > min(broker_time)
            THEN count(*) / ((epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6) END AS records_per_second
FROM r
GROUP BY batch_id
