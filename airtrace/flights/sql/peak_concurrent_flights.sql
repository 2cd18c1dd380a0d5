-- A peak is always reached at a second in which some leg begins, or at midnight.
WITH active AS (
    SELECT day, greatest(started_at, day * 86400) AS begins, ended_at
    FROM (SELECT *, unnest(generate_series(started_at // 86400, ended_at // 86400)) AS day
          FROM $flight_legs)
),
counted AS (
    SELECT day, moment, count(*) AS flights,
           count(*) FILTER (moment BETWEEN begins AND ended_at) AS at_once
    FROM (SELECT DISTINCT day, begins AS moment FROM active) JOIN active USING (day)
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + day::INT AS utc_date, flights, at_once AS peak_flights, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY day ORDER BY at_once DESC, moment) = 1
