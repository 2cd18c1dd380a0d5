SELECT * EXCLUDE (utc_date), max(observed_at) OVER () - observed_at AS age_s,
       age_s <= 300 AS is_live
FROM $points
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY aircraft_id)
