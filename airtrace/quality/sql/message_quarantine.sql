SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN (lon IS NULL AND (body ->> 'longitud') IS NOT NULL)
              OR (lat IS NULL AND (body ->> 'latitud') IS NOT NULL)
              OR (altitude_m IS NULL AND (body ->> 'altitud') IS NOT NULL)
              OR (speed_ms IS NULL AND (body ->> 'velocidad') IS NOT NULL)
              OR (observed_at IS NULL AND (body ->> 'timestamp') IS NOT NULL) THEN 'mistyped'
       END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM $message_objects JOIN $decoded USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
