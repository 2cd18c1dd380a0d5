SELECT aircraft_id, callsign, leg AS started_at, count(*) AS circling_points,
       min(observed_at) AS first_circling_at, max(observed_at) AS last_circling_at
FROM (
    SELECT *, observed_at - first_value(observed_at) OVER recent AS span_s,
           first_value(lat) OVER recent AS other_lat, first_value(lon) OVER recent AS other_lon,
           avg(speed_ms) OVER recent AS mean_speed_ms
    FROM $leg_points
    WINDOW recent AS (PARTITION BY aircraft_id, leg ORDER BY observed_at RANGE 600 PRECEDING)
)
WHERE span_s >= 480 AND $distance < span_s * mean_speed_ms / 4
GROUP BY aircraft_id, callsign, leg
