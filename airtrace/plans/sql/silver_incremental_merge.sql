WITH stored AS (SELECT *, true AS present FROM $silver),
everything AS (FROM bronze_observations UNION ALL BY NAME FROM $stream_messages_to_bronze),
merged AS (WITH bronze_observations AS (FROM everything) FROM $silver)
SELECT m.*, CASE WHEN s.present IS NULL THEN 'inserted'
                 WHEN (m.callsign, m.country, m.lon, m.lat, m.altitude_m, m.speed_ms)
                      IS DISTINCT FROM
                      (s.callsign, s.country, s.lon, s.lat, s.altitude_m, s.speed_ms) THEN 'updated'
                 ELSE 'kept' END AS merge_action
FROM merged m
LEFT JOIN stored s ON m.aircraft_id IS NOT DISTINCT FROM s.aircraft_id
                  AND m.observed_at IS NOT DISTINCT FROM s.observed_at
