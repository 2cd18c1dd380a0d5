-- The airborne rows that can be drawn on a flight path, duplicates included.
SELECT * FROM $airborne
WHERE aircraft_id IS NOT NULL AND observed_at BETWEEN 0 AND 4102444799
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND isfinite(altitude_m) AND isfinite(speed_ms)
