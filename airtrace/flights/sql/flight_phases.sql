WITH steps AS (
    SELECT *, lead(observed_at) OVER own AS next_at, lead(altitude_m) OVER own AS next_altitude_m,
           (next_altitude_m - altitude_m) / (next_at - observed_at) AS rate,
           CASE WHEN rate > 2.5 THEN 'climb' WHEN rate < -2.5 THEN 'descent'
                ELSE 'level' END AS phase
    FROM $leg_points WINDOW own AS (PARTITION BY aircraft_id, leg ORDER BY observed_at)
    QUALIFY next_at IS NOT NULL
)
SELECT aircraft_id, callsign, min(observed_at) AS started_at, max(next_at) AS ended_at, phase,
       arg_min(altitude_m, observed_at) AS start_altitude_m,
       arg_max(next_altitude_m, observed_at) AS end_altitude_m, count(*) AS step_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id, leg ORDER BY observed_at)
            - row_number() OVER (PARTITION BY aircraft_id, leg, phase ORDER BY observed_at) AS run
    FROM steps
)
GROUP BY aircraft_id, callsign, leg, phase, run
