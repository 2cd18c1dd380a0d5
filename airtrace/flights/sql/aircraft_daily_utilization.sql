WITH intervals AS (
    SELECT *, lead(observed_at) OVER (PARTITION BY aircraft_id ORDER BY observed_at) AS next_at
    FROM $points QUALIFY next_at - observed_at <= 1800
),
parts AS (
    SELECT aircraft_id, speed_ms, day,
           least(next_at, (day + 1) * 86400) - greatest(observed_at, day * 86400) AS seconds
    FROM (SELECT *, unnest(generate_series(observed_at // 86400, (next_at - 1) // 86400)) AS day
          FROM intervals)
)
SELECT aircraft_id, DATE '1970-01-01' + day::INT AS utc_date, sum(seconds)::BIGINT AS airborne_s,
       sum(seconds * speed_ms) AS flown_m, flown_m / airborne_s AS time_weighted_speed_ms
FROM parts
GROUP BY aircraft_id, day
