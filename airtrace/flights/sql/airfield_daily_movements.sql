WITH placed AS (
    SELECT m.*, b.lat, b.lon
    FROM $takeoffs_and_landings m
    LEFT JOIN (FROM bronze_observations WHERE abs(lat) <= 90 AND abs(lon) <= 180) b
           ON b.aircraft_id = m.aircraft_id
          AND b.observed_at = CASE movement WHEN 'takeoff' THEN previous_at ELSE event_at END
    QUALIFY row_number() OVER (PARTITION BY m.aircraft_id, event_at ORDER BY b.lat, b.lon) = 1
),
attributed AS (
    SELECT placed.*, cell_y, cell_x
    FROM placed
    LEFT JOIN (SELECT *, centre_lat AS other_lat, centre_lon AS other_lon FROM $airfield_discovery)
           ON lat IS NOT NULL AND $distance <= 10000
    QUALIFY row_number() OVER (
        PARTITION BY aircraft_id, event_at ORDER BY $distance, cell_y, cell_x
    ) = 1
)
SELECT cell_y, cell_x, DATE '1970-01-01' + (event_at // 86400)::INT AS utc_date,
       count(*) FILTER (movement = 'takeoff') AS takeoffs,
       count(*) FILTER (movement = 'landing') AS landings,
       count(DISTINCT aircraft_id) AS aircraft,
       max(in_hour) AS peak_hour_movements
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, event_at // 3600) AS in_hour
    FROM attributed
)
GROUP BY ALL
