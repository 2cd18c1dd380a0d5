SELECT * EXCLUDE (is_gold),
       CASE WHEN NOT is_gold THEN 'kept'
            WHEN count(*) OVER track = 1 THEN 'inserted' ELSE 'updated' END AS merge_action
FROM (SELECT *, true AS is_gold FROM $gold
      UNION ALL BY NAME SELECT *, false AS is_gold FROM served_tracks)
WINDOW track AS (PARTITION BY aircraft_id, callsign, country)
QUALIFY row_number() OVER (track ORDER BY last_seen_at DESC NULLS LAST, is_gold DESC) = 1
