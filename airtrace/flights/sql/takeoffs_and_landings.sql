WITH states AS (
    SELECT aircraft_id, observed_at, bool_or(altitude_m > 0 AND speed_ms > 0) AS airborne
    FROM bronze_observations
    WHERE aircraft_id IS NOT NULL AND observed_at BETWEEN 0 AND 4102444799
      AND NOT (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms))
    GROUP BY ALL
),
movements AS (
    SELECT aircraft_id, observed_at AS event_at, lag(observed_at) OVER own AS previous_at,
           CASE WHEN airborne THEN 'takeoff' ELSE 'landing' END AS movement
    FROM states WINDOW own AS (PARTITION BY aircraft_id ORDER BY observed_at)
    QUALIFY event_at - previous_at <= 300 AND airborne <> lag(airborne) OVER own
)
SELECT *, CASE WHEN movement = 'takeoff' AND lag(movement) OVER own = 'landing'
               THEN event_at - lag(event_at) OVER own END AS turnaround_s
FROM movements WINDOW own AS (PARTITION BY aircraft_id ORDER BY event_at)
