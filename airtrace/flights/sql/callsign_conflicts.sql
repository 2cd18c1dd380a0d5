WITH legs AS (FROM $flight_legs WHERE callsign NOT IN ('', 'Desconocido'))
SELECT a.callsign, a.aircraft_id AS aircraft_a, b.aircraft_id AS aircraft_b,
       greatest(a.started_at, b.started_at) AS overlap_start,
       least(a.ended_at, b.ended_at) AS overlap_end
FROM legs a JOIN legs b ON a.callsign = b.callsign AND a.aircraft_id < b.aircraft_id
WHERE overlap_start <= overlap_end
