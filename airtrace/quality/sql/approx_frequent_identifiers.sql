SELECT field_name, field_value, count(*) AS estimated_rows,
       (SELECT count(*) FROM bronze_observations) AS total_rows
FROM (SELECT unnest(['aircraft_id', 'callsign']) AS field_name,
             unnest([aircraft_id, callsign]) AS field_value
      FROM bronze_observations)
WHERE field_value IS NOT NULL
GROUP BY field_name, field_value
HAVING count(*) * 200 >= (SELECT count(*) FROM bronze_observations)
