SELECT aircraft_id, observed_at, count(*) AS copies,
       count(DISTINCT (callsign, country, lon, lat, altitude_m, speed_ms)) AS versions,
       min(altitude_m) AS min_altitude_m, max(altitude_m) AS max_altitude_m,
       min(speed_ms) AS min_speed_ms, max(speed_ms) AS max_speed_ms,
       count(DISTINCT (lat, lon)) > 1 AS position_differs,
       count(DISTINCT (callsign, country)) > 1 AS identity_differs
FROM $airborne
GROUP BY aircraft_id, observed_at
HAVING versions > 1
