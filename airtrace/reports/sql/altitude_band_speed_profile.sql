SELECT least(floor(altitude_m / 1000) * 1000, 20000)::INT AS band_m,
       count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft,
       avg(speed_ms) AS avg_speed_ms, stddev_samp(speed_ms) AS stddev_speed_ms,
       median(speed_ms) AS median_speed_ms
FROM $points
GROUP BY band_m
