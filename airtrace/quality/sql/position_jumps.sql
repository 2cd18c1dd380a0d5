SELECT aircraft_id, observed_at, previous_at, $distance AS distance_m,
       distance_m / (observed_at - previous_at) AS implied_speed_ms
FROM (
    SELECT *, lag(observed_at) OVER own AS previous_at,
           lag(lat) OVER own AS other_lat, lag(lon) OVER own AS other_lon
    FROM $points WINDOW own AS (PARTITION BY aircraft_id ORDER BY observed_at)
)
WHERE implied_speed_ms > 600
