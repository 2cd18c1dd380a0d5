SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(broker_at) OVER log AS before_at, broker_at AS after_at
FROM $message_objects
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
