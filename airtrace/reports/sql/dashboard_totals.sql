SELECT grouping(country) = 1 AS is_total, country, count(*) AS tracks,
       count(DISTINCT aircraft_id) AS aircraft, sum(sightings)::BIGINT AS sightings,
       max(max_altitude_m) AS max_altitude_m, avg(avg_speed_ms) AS mean_track_speed_ms,
       max(last_seen_at) AS last_seen_at
FROM $gold
GROUP BY ROLLUP (country)
HAVING count(*) > 0
