WITH bronze_observations AS $stream_messages_to_bronze
SELECT window_start, country, count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft,
       max(altitude_m) AS max_altitude_m
FROM (SELECT *, observed_at // 300 * 300 - unnest([0, 300]) AS window_start FROM $points)
GROUP BY window_start, country
