-- One summary per track. The detour through text makes 1.005 go up, as it does in Spark.
SELECT aircraft_id, callsign, country,
       max(altitude_m) AS max_altitude_m,
       coalesce(round(TRY_CAST(avg(speed_ms)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
                avg(speed_ms)) AS avg_speed_ms,
       count(*) AS sightings,
       max(observed_at) AS last_seen_at,
       first(lat ORDER BY observed_at DESC NULLS LAST) AS last_lat,
       first(lon ORDER BY observed_at DESC NULLS LAST) AS last_lon
FROM $silver
GROUP BY aircraft_id, callsign, country
