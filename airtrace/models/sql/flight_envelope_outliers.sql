SELECT aircraft_id, observed_at, altitude_m, speed_ms,
       (da * da * vs - 2 * da * ds * cov + ds * ds * va) / (va * vs - cov * cov) AS score
FROM (
    SELECT *, altitude_m - avg(altitude_m) OVER () AS da, speed_ms - avg(speed_ms) OVER () AS ds,
           var_samp(altitude_m) OVER () AS va, var_samp(speed_ms) OVER () AS vs,
           covar_samp(altitude_m, speed_ms) OVER () AS cov
    FROM $points
)
WHERE va * vs - cov * cov > 1e-12 * va * vs AND score > 16
