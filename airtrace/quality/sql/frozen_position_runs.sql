SELECT aircraft_id, callsign, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       lat, lon, count(*) AS observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id, leg ORDER BY observed_at)
            - row_number() OVER (PARTITION BY aircraft_id, leg, lat, lon ORDER BY observed_at)
              AS run
    FROM $leg_points
)
GROUP BY aircraft_id, callsign, leg, lat, lon, run
HAVING observations >= 3
