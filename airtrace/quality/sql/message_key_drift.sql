SELECT key AS json_key,
       key IN ('id_vuelo', 'callsign', 'pais', 'longitud', 'latitud', 'altitud', 'velocidad',
               'timestamp') AS in_schema,
       count(*) AS messages, count(*) - count(value) AS null_values,
       min(broker_at) AS first_seen_at, max(broker_at) AS last_seen_at
FROM (SELECT broker_at, unnest(map_entries(body::MAP(VARCHAR, JSON)), recursive := true)
      FROM $message_objects)
GROUP BY key
