SELECT coalesce(g.aircraft_id, s.aircraft_id) AS aircraft_id,
       coalesce(g.callsign, s.callsign) AS callsign,
       coalesce(g.country, s.country) AS country,
       CASE WHEN s.sightings IS NULL THEN 'added' WHEN g.sightings IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN g.max_altitude_m <> s.max_altitude_m THEN 'max_altitude_m' END,
           CASE WHEN g.avg_speed_ms <> s.avg_speed_ms THEN 'avg_speed_ms' END,
           CASE WHEN g.sightings <> s.sightings THEN 'sightings' END,
           CASE WHEN g.last_seen_at IS DISTINCT FROM s.last_seen_at THEN 'last_seen_at' END,
           CASE WHEN g.last_lat <> s.last_lat THEN 'last_lat' END,
           CASE WHEN g.last_lon <> s.last_lon THEN 'last_lon' END) END AS changed_columns,
       g.last_seen_at AS gold_last_seen_at,
       s.last_seen_at AS served_last_seen_at
FROM $gold g
FULL JOIN served_tracks s ON (g.aircraft_id, g.callsign, g.country)
                             IS NOT DISTINCT FROM (s.aircraft_id, s.callsign, s.country)
WHERE changed_columns IS DISTINCT FROM ''
