WITH steps AS (
    SELECT *, lead(p) OVER (PARTITION BY aircraft_id, callsign ORDER BY observed_at) AS onward
    FROM $points p
),
between_points AS (
    SELECT *, (minute_at - observed_at) / (onward.observed_at - observed_at) AS share,
           onward.lon - lon AS turn,
           lon + (turn - 360 * floor((turn + 180) / 360)) * share AS unwrapped
    FROM (SELECT *, unnest(range(observed_at // 60 * 60 + 60, onward.observed_at, 60)) AS minute_at
          FROM steps WHERE onward.observed_at - observed_at <= 300)
)
SELECT aircraft_id, callsign, observed_at AS minute_at, lon, lat, altitude_m, speed_ms,
       false AS interpolated
FROM steps WHERE observed_at % 60 = 0
UNION ALL
SELECT aircraft_id, callsign, minute_at, unwrapped - 360 * floor((unwrapped + 180) / 360),
       lat + (onward.lat - lat) * share, altitude_m + (onward.altitude_m - altitude_m) * share,
       speed_ms + (onward.speed_ms - speed_ms) * share, true
FROM between_points
