SELECT *, CASE WHEN (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms)) IS NOT FALSE
                   THEN 'incomplete'
               WHEN altitude_m <= 0 OR speed_ms <= 0 THEN 'grounded'
               ELSE 'duplicate' END AS cause,
       count(*) AS copies
FROM (FROM bronze_observations EXCEPT ALL FROM $silver)
GROUP BY ALL
