SELECT CASE WHEN observed_at BETWEEN 0 AND 4102444799
            THEN DATE '1970-01-01' + (observed_at // 86400)::INT END AS utc_date,
       count(*) AS row_count,
       count(DISTINCT (aircraft_id, callsign, country, lon, lat, altitude_m, speed_ms, observed_at))
           AS distinct_rows,
       count(DISTINCT aircraft_id) AS aircraft,
       min(observed_at) AS first_at,
       max(observed_at) AS last_at
FROM bronze_observations
GROUP BY utc_date
