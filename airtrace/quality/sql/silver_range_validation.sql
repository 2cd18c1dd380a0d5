SELECT *, concat_ws(',',
           CASE WHEN regexp_full_match(aircraft_id, '[0-9a-f]{6}') IS NOT TRUE
                THEN 'aircraft_id' END,
           CASE WHEN (observed_at BETWEEN 0 AND 4102444799) IS NOT TRUE THEN 'observed_at' END,
           CASE WHEN abs(lat) > 90 THEN 'lat' END,
           CASE WHEN abs(lon) > 180 THEN 'lon' END,
           CASE WHEN altitude_m > 20000 THEN 'altitude_m' END,
           CASE WHEN speed_ms > 600 THEN 'speed_ms' END) AS violations
FROM $silver
WHERE violations <> ''
