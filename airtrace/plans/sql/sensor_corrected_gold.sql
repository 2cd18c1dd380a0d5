WITH valid AS (
    SELECT *, coalesce(callsign, '') NOT IN ('', 'Desconocido') AS named,
           aircraft_id <> '000000' AS own
    FROM (FROM $silver EXCEPT SELECT * EXCLUDE (violations) FROM $silver_range_validation)
),
filled AS (
    SELECT p.* REPLACE (coalesce(s.callsign, p.callsign) AS callsign), s.named AS is_filled
    FROM valid p
    LEFT JOIN (FROM valid WHERE named AND own) s
           ON s.aircraft_id = CASE WHEN NOT p.named THEN p.aircraft_id END
          AND s.observed_at BETWEEN p.observed_at - 600 AND p.observed_at + 600
    QUALIFY row_number() OVER (
        PARTITION BY p.aircraft_id, p.observed_at
        ORDER BY abs(s.observed_at - p.observed_at), s.observed_at
    ) = 1
),
repaired AS (
    SELECT *, median(altitude_m) OVER around AS median_m,
           own AND count(*) OVER around >= 3 AND abs(altitude_m - median_m) > 1000 AS is_spike
    FROM filled
    WINDOW around AS (PARTITION BY aircraft_id, callsign ORDER BY observed_at
                      RANGE BETWEEN 90 PRECEDING AND 90 FOLLOWING)
)
SELECT aircraft_id, callsign, country,
       max(CASE WHEN is_spike THEN median_m ELSE altitude_m END) AS max_altitude_m,
       round((sum(round(speed_ms * 1000)) / (1000 * count(*)))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS avg_speed_ms,
       count(*) AS sightings,
       max(observed_at) AS last_seen_at,
       arg_max(lat, observed_at) AS last_lat,
       arg_max(lon, observed_at) AS last_lon,
       count(is_filled) AS filled_callsigns,
       count(*) FILTER (is_spike) AS repaired_altitudes
FROM repaired
GROUP BY aircraft_id, callsign, country
