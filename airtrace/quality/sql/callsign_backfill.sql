WITH marked AS (SELECT *, coalesce(callsign, '') NOT IN ('', 'Desconocido') AS named FROM $points)
SELECT p.aircraft_id, p.observed_at, p.callsign,
       s.callsign AS filled_callsign, s.observed_at AS source_at
FROM (FROM marked WHERE NOT named) p
LEFT JOIN (FROM marked WHERE named) s
       ON s.aircraft_id = p.aircraft_id
      AND s.observed_at BETWEEN p.observed_at - 600 AND p.observed_at + 600
QUALIFY row_number() OVER (
    PARTITION BY p.aircraft_id, p.observed_at
    ORDER BY abs(s.observed_at - p.observed_at), s.observed_at
) = 1
