WITH RECURSIVE ground AS (
    SELECT DISTINCT aircraft_id, observed_at, lat, lon,
           floor(lat * 128)::INT AS y, floor(lon * 128)::INT AS x
    FROM bronze_observations
    WHERE aircraft_id IS NOT NULL AND observed_at IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
      AND NOT (isnan(altitude_m) OR isnan(speed_ms)) AND (altitude_m <= 0 OR speed_ms <= 0)
),
dense AS (SELECT y, x FROM ground GROUP BY y, x HAVING count(*) >= 3),
reachable(y, x, cell_y, cell_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reachable r
    JOIN dense d ON d.y BETWEEN cell_y - 1 AND cell_y + 1 AND d.x BETWEEN cell_x - 1 AND cell_x + 1
)
SELECT cell_y, cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS readings,
       count(DISTINCT aircraft_id) AS aircraft, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM ground
JOIN (FROM reachable QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY cell_y, cell_x) = 1)
     USING (y, x)
GROUP BY cell_y, cell_x
