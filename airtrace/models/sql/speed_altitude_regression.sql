SELECT country, count(*) AS tracks,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT country, max_altitude_m AS x, avg_speed_ms AS y FROM $gold)
WHERE isfinite(x) AND isfinite(y)
GROUP BY country
HAVING tracks > 5
