WITH active AS (
    SELECT DISTINCT aircraft_id, utc_date,
           min(utc_date) OVER (PARTITION BY aircraft_id) AS first_date
    FROM $points
)
SELECT d.utc_date,
       count(*) FILTER (a.utc_date = d.utc_date) AS active_aircraft,
       count(*) FILTER (a.first_date = d.utc_date) AS new_aircraft,
       count(DISTINCT aircraft_id) FILTER (a.utc_date >= d.utc_date - 6) AS active_7_days,
       count(DISTINCT aircraft_id) AS known_aircraft
FROM (SELECT DISTINCT utc_date FROM active) d JOIN active a ON a.utc_date <= d.utc_date
GROUP BY d.utc_date
