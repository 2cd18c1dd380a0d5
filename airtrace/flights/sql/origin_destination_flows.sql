SELECT floor(start_lat)::INT AS origin_lat, floor(start_lon)::INT AS origin_lon,
       floor(end_lat)::INT AS dest_lat, floor(end_lon)::INT AS dest_lon,
       count(*) AS flights, count(DISTINCT aircraft_id) AS aircraft,
       avg(ended_at - started_at) AS avg_duration_s
FROM $flight_legs
WHERE origin_lat <> dest_lat OR origin_lon <> dest_lon
GROUP BY ALL
