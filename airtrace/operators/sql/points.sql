-- The best drawable row of each aircraft and second, with its date.
SELECT *, DATE '1970-01-01' + (observed_at // 86400)::INT AS utc_date FROM $drawable
QUALIFY row_number() OVER (
    PARTITION BY aircraft_id, observed_at
    ORDER BY altitude_m DESC, speed_ms DESC, lat, lon, callsign NULLS LAST, country NULLS LAST
) = 1
