SELECT callsign, country, count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft,
       min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at
FROM $silver
GROUP BY callsign, country
