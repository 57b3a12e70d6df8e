-- Records with byte-identical values grouped; the earliest record of each group and the group size.
WITH r AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, batch_id, broker_time, value
  FROM trade_messages WHERE topic = 'raw_crypto_trades'
)
SELECT arg_min(msg_offset, (broker_time, msg_offset)) AS msg_offset,
       arg_min(batch_id, (broker_time, msg_offset)) AS batch_id,
       count(*) AS copies
FROM r
GROUP BY value
