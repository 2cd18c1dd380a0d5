SELECT lag(observed_at) OVER (ORDER BY observed_at) AS last_seen_at, observed_at AS resumed_at,
       resumed_at - last_seen_at AS gap_s, count(*) AS rows_at_resume
FROM bronze_observations
WHERE observed_at BETWEEN 0 AND 4102444799
GROUP BY observed_at
QUALIFY gap_s > 90
