SELECT aircraft_id, callsign, leg AS started_at, max(observed_at) AS ended_at,
       arg_min(lat, observed_at) AS start_lat, arg_min(lon, observed_at) AS start_lon,
       arg_max(lat, observed_at) AS end_lat, arg_max(lon, observed_at) AS end_lon,
       count(*) AS sightings, max(altitude_m) AS max_altitude_m, avg(speed_ms) AS avg_speed_ms,
       coalesce(sum($distance), 0) AS distance_m
FROM (
    SELECT *, lag(lat) OVER own AS other_lat, lag(lon) OVER own AS other_lon
    FROM $leg_points WINDOW own AS (PARTITION BY aircraft_id, leg ORDER BY observed_at)
)
GROUP BY aircraft_id, callsign, leg
