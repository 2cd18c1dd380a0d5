WITH fixes AS $points
SELECT aircraft_id AS aircraft_a, aircraft_b, utc_date, count(*) AS point_pairs,
       min($distance) AS min_distance_m, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM (
    SELECT a.*, b.aircraft_id AS aircraft_b, b.lat AS other_lat, b.lon AS other_lon
    FROM (SELECT *, observed_at + unnest(generate_series(-15, 15)) AS near FROM fixes) a
    JOIN fixes b ON b.observed_at = a.near
    WHERE a.aircraft_id < b.aircraft_id AND abs(a.altitude_m - b.altitude_m) < 300
)
WHERE $distance <= 5000
GROUP BY ALL
