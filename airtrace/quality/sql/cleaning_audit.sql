SELECT raw_rows, raw_rows - complete_rows AS incomplete_rows,
       complete_rows - airborne_rows AS grounded_rows, airborne_rows - clean_rows AS duplicate_rows,
       clean_rows, raw_rows - clean_rows AS discarded_rows
FROM (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (NOT (isnan(lon) OR isnan(lat) OR isnan(altitude_m) OR isnan(speed_ms)))
               AS complete_rows,
           (SELECT count(*) FROM $airborne) AS airborne_rows,
           (SELECT count(*) FROM $silver) AS clean_rows
    FROM bronze_observations
)
