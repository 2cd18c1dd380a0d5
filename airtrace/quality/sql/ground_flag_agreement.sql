SELECT CASE WHEN (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms)) IS NOT FALSE
                THEN 'incomplete'
            WHEN altitude_m > 0 AND speed_ms > 0 THEN 'airborne'
            ELSE 'grounded' END AS verdict,
       CASE WHEN on_ground THEN 'ground' WHEN NOT on_ground THEN 'air'
            ELSE 'unknown' END AS feed_flag,
       count(*) AS state_count, count(DISTINCT aircraft_id) AS aircraft,
       count(*) / sum(count(*)) OVER (PARTITION BY verdict) AS verdict_share
FROM $feed_states
GROUP BY verdict, feed_flag
