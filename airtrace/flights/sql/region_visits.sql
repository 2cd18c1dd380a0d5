WITH numbered AS (
    SELECT *, row_number() OVER own AS number, lead(observed_at) OVER own AS next_at
    FROM $leg_points WINDOW own AS (PARTITION BY aircraft_id, leg ORDER BY observed_at)
)
SELECT region_id, aircraft_id, callsign, min(observed_at) AS entered_at,
       max(observed_at) AS last_inside_at, first(next_at ORDER BY observed_at DESC) AS exited_at,
       count(*) AS observations
FROM (
    SELECT *, number - row_number() OVER (
                  PARTITION BY region_id, aircraft_id, leg ORDER BY observed_at) AS run
    FROM numbered JOIN region_boxes ON $box_holds_point
)
GROUP BY region_id, aircraft_id, callsign, leg, run
