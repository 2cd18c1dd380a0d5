-- One observation per broker record, after the record's position and time.
SELECT msg_partition, msg_offset, broker_ts, broker_at,
       body ->> 'id_vuelo' AS aircraft_id,
       body ->> 'callsign' AS callsign,
       body ->> 'pais' AS country,
       measures[1] AS lon, measures[2] AS lat, measures[3] AS altitude_m, measures[4] AS speed_ms,
       CASE WHEN json_type(body -> 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'timestamp' AS BIGINT) END AS observed_at
FROM (
    SELECT *, [CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN v::DOUBLE END
               FOR v IN json_extract(body, ['longitud', 'latitud', 'altitud', 'velocidad'])]
              AS measures
    FROM $message_objects
)
