SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY altitude_m DESC, aircraft_id))::INT
           AS place,
       aircraft_id, callsign, altitude_m, speed_ms, observed_at
FROM (
    SELECT * FROM $silver WHERE aircraft_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, aircraft_id ORDER BY altitude_m DESC, observed_at NULLS LAST
    ) = 1
)
QUALIFY place <= 5
