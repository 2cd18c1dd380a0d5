SELECT (row_number() OVER (
           ORDER BY observed_at DESC NULLS LAST, aircraft_id NULLS LAST, callsign NULLS LAST,
                    country NULLS LAST, lon NULLS LAST, lat NULLS LAST, altitude_m NULLS LAST,
                    speed_ms NULLS LAST
       ))::INT AS place,
       *, count(*) OVER () AS total_rows
FROM bronze_observations
QUALIFY place <= 20
