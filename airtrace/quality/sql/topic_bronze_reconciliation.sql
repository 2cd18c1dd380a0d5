SELECT msg_partition, status, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT msg_partition, msg_offset, CASE
        WHEN aircraft_id IS NULL OR observed_at IS NULL THEN 'unidentified'
        WHEN EXISTS (
            FROM bronze_observations b
            WHERE b.aircraft_id = m.aircraft_id AND b.observed_at = m.observed_at
              AND (b.callsign, b.country, b.lon, b.lat, b.altitude_m, b.speed_ms)
                  IS NOT DISTINCT FROM
                  (m.callsign, m.country, m.lon, m.lat, m.altitude_m, m.speed_ms)
        ) THEN 'stored'
        WHEN EXISTS (
            FROM bronze_observations b
            WHERE b.aircraft_id = m.aircraft_id AND b.observed_at = m.observed_at
        ) THEN 'conflicting'
        ELSE 'backlog' END AS status
    FROM $decoded m
)
GROUP BY msg_partition, status
