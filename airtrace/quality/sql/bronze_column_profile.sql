WITH cells AS (
    SELECT unnest(['aircraft_id', 'callsign', 'country']) AS column_name,
           unnest([aircraft_id, callsign, country]) AS content, length(content)::DOUBLE AS size
    FROM bronze_observations
    UNION ALL
    SELECT name, (CASE WHEN number = 0 THEN 0 ELSE number END)::VARCHAR, number
    FROM (SELECT unnest(['lon', 'lat', 'altitude_m', 'speed_ms']) AS name,
                 unnest([lon, lat, altitude_m, speed_ms]) AS number
          FROM bronze_observations)
    UNION ALL
    SELECT 'observed_at', observed_at::VARCHAR, observed_at FROM bronze_observations
)
SELECT column_name, count(cells.column_name) AS row_count,
       row_count - count(content) AS null_count,
       count(*) FILTER (isnan(size)) AS nan_count,
       count(DISTINCT content) FILTER (NOT isnan(size)) AS distinct_count,
       min(size) FILTER (NOT isnan(size)) AS min_value,
       max(size) FILTER (NOT isnan(size)) AS max_value
FROM (SELECT column_name FROM (DESCRIBE bronze_observations)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
