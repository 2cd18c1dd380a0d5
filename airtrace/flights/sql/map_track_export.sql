SELECT aircraft_id, callsign, utc_date, count(*) AS point_count,
       list(observed_at ORDER BY observed_at) AS times, list(lon ORDER BY observed_at) AS lons,
       list(lat ORDER BY observed_at) AS lats, list(altitude_m ORDER BY observed_at) AS altitudes_m
FROM $points
GROUP BY aircraft_id, callsign, utc_date
HAVING point_count >= 2
