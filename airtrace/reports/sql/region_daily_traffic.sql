SELECT region_id, region_name, utc_date, count(aircraft_id) AS observations,
       count(DISTINCT aircraft_id) AS aircraft, avg(speed_ms) AS avg_speed_ms,
       max(altitude_m) AS max_altitude_m
FROM region_boxes LEFT JOIN $points ON $box_holds_point
GROUP BY ALL
