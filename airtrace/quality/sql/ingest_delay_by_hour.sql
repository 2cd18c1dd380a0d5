SELECT hour_start, count(*) AS messages, count(*) FILTER (delay_s > 600) AS late_messages,
       min(delay_s) FILTER (reached * 100 >= total * 50) AS p50_delay_s,
       min(delay_s) FILTER (reached * 100 >= total * 99) AS p99_delay_s,
       max(delay_s) AS max_delay_s
FROM (
    SELECT floor(broker_at / 3600)::BIGINT * 3600 AS hour_start, broker_at - observed_at AS delay_s,
           count(*) OVER (PARTITION BY hour_start ORDER BY delay_s) AS reached,
           count(*) OVER (PARTITION BY hour_start) AS total
    FROM $decoded WHERE observed_at BETWEEN 0 AND 4102444799
)
GROUP BY hour_start
