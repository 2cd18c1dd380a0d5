SELECT (row_number() OVER (
           ORDER BY altitude_m DESC, callsign NULLS LAST, country NULLS LAST, speed_ms
       ))::INT AS place,
       callsign, country, altitude_m, speed_ms
FROM $silver
QUALIFY place <= 5
