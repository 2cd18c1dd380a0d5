SELECT cells_per_degree,
       floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
       count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft,
       avg(altitude_m) AS avg_altitude_m
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM $points)
GROUP BY ALL
