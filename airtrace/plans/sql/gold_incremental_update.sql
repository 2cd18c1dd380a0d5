WITH stored AS $gold,
everything AS (FROM bronze_observations UNION ALL BY NAME FROM $stream_messages_to_bronze),
updated AS (WITH bronze_observations AS (FROM everything) FROM $gold)
SELECT u.*, s.sightings AS previous_sightings
FROM updated u
LEFT JOIN stored s ON (u.aircraft_id, u.callsign, u.country)
                      IS NOT DISTINCT FROM (s.aircraft_id, s.callsign, s.country)
