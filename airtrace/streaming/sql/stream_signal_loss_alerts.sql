WITH bronze_observations AS $stream_messages_to_bronze
SELECT aircraft_id, observed_at AS lost_at, lat, lon, altitude_m,
       lead(observed_at) OVER (PARTITION BY aircraft_id ORDER BY observed_at) AS regained_at
FROM $points
QUALIFY altitude_m > 5000 AND coalesce(regained_at, max(observed_at) OVER ()) - observed_at > 600
