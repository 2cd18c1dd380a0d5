WITH hourly AS (
    SELECT observed_at // 3600 * 3600 AS hour_start, country, count(*) AS observations,
           count(DISTINCT aircraft_id) AS aircraft, avg(speed_ms) AS avg_speed_ms
    FROM $points GROUP BY ALL
)
SELECT h.*, h.observations / sum(h.observations) OVER (PARTITION BY h.hour_start) AS traffic_share,
       h.observations - coalesce(earlier.observations, 0) AS observations_change
FROM hourly h
LEFT JOIN hourly earlier ON earlier.hour_start = h.hour_start - 3600
                        AND earlier.country IS NOT DISTINCT FROM h.country
