-- The Bronze rows that are complete and in the air.
SELECT * FROM bronze_observations
WHERE NOT (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms))
  AND altitude_m > 0 AND speed_ms > 0
