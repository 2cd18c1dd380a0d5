SELECT floor(broker_at / 300)::BIGINT * 300 AS window_start,
       count(*) AS messages,
       count(*) FILTER (class = 'blank') AS blank_rows,
       count(*) FILTER (class = 'incomplete') AS incomplete_rows,
       count(*) FILTER (class = 'grounded') AS grounded_rows,
       count(*) FILTER (class = 'airborne') AS airborne_rows,
       (blank_rows + incomplete_rows) / messages AS unusable_share
FROM (
    SELECT broker_at, CASE
        WHEN coalesce(aircraft_id, callsign, country) IS NULL
             AND coalesce(lon, lat, altitude_m, speed_ms, observed_at) IS NULL THEN 'blank'
        WHEN (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms)) IS NOT FALSE
            THEN 'incomplete'
        WHEN altitude_m <= 0 OR speed_ms <= 0 THEN 'grounded'
        ELSE 'airborne' END AS class
    FROM $decoded
)
GROUP BY window_start
