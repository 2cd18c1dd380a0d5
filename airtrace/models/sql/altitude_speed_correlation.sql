SELECT count(*) AS tracks,
       CASE WHEN count(DISTINCT max_altitude_m) > 1 AND count(DISTINCT avg_speed_ms) > 1
            THEN corr(max_altitude_m, avg_speed_ms) END AS correlation
FROM $gold
WHERE isfinite(max_altitude_m) AND isfinite(avg_speed_ms)
