SELECT * EXCLUDE (broker_ts, broker_at)
FROM $decoded
QUALIFY msg_offset >= min(msg_offset) FILTER (
    epoch_us(broker_ts) >= (SELECT max(epoch_us(broker_ts)) FROM topic_messages) - 86400000000
) OVER (PARTITION BY msg_partition)
