SELECT aircraft_id, callsign, observed_at, altitude_m,
       median(altitude_m) OVER around AS repaired_altitude_m,
       count(*) OVER around AS neighbourhood_points
FROM $points
WINDOW around AS (PARTITION BY aircraft_id, callsign ORDER BY observed_at
                  RANGE BETWEEN 90 PRECEDING AND 90 FOLLOWING)
QUALIFY neighbourhood_points >= 3 AND abs(altitude_m - repaired_altitude_m) > 1000
