SELECT (row_number() OVER (ORDER BY avg_speed_ms DESC, country NULLS LAST))::INT AS place, *
FROM (
    SELECT country,
           coalesce(round(TRY_CAST(avg(speed_ms)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
                    avg(speed_ms)) AS avg_speed_ms
    FROM $silver GROUP BY country HAVING count(*) > 5
)
