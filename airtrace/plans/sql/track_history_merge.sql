SELECT aircraft_id, callsign, country,
       max(max_altitude_m) AS max_altitude_m,
       CASE WHEN count(*) = 1 THEN max(avg_speed_ms)
            ELSE sum(avg_speed_ms * sightings) / sum(sightings) END AS avg_speed_ms,
       sum(sightings)::BIGINT AS sightings,
       max(last_seen_at) AS last_seen_at,
       first(last_lat ORDER BY last_seen_at DESC NULLS LAST, is_gold DESC) AS last_lat,
       first(last_lon ORDER BY last_seen_at DESC NULLS LAST, is_gold DESC) AS last_lon
FROM (SELECT *, true AS is_gold FROM $gold
      UNION ALL BY NAME SELECT *, false AS is_gold FROM served_tracks)
GROUP BY aircraft_id, callsign, country
