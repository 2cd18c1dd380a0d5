-- The points, each with the time at which its leg began.
SELECT * EXCLUDE (gap_s),
       max(CASE WHEN gap_s IS NULL OR gap_s > 1800 THEN observed_at END)
           OVER (PARTITION BY aircraft_id, callsign ORDER BY observed_at) AS leg
FROM (
    SELECT *, observed_at - lag(observed_at)
                  OVER (PARTITION BY aircraft_id, callsign ORDER BY observed_at) AS gap_s
    FROM $points
)
