-- The best airborne row of each aircraft and second.
SELECT * FROM $airborne
QUALIFY row_number() OVER (
    PARTITION BY aircraft_id, observed_at
    ORDER BY altitude_m DESC, speed_ms DESC, lat, lon, callsign NULLS LAST, country NULLS LAST
) = 1
