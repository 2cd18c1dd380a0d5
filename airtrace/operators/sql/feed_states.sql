-- One observation per state of a readable, successful response, with the feed's ground flag.
SELECT snapshot_id, state_index,
       state ->> 0 AS aircraft_id,
       CASE WHEN (state ->> 1) <> '' THEN regexp_replace(state ->> 1,
                '\A[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+\z', '', 'g')
            ELSE 'Desconocido' END AS callsign,
       state ->> 2 AS country,
       measures[1] AS lon, measures[2] AS lat, measures[3] AS altitude_m, measures[4] AS speed_ms,
       fetched_at AS observed_at,
       CASE WHEN json_type(state -> 8) = 'BOOLEAN' THEN (state -> 8)::BOOLEAN END AS on_ground
FROM (
    SELECT *, [CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN v::DOUBLE END
               FOR v IN json_extract(state, ['/5', '/6', '/7', '/9'])] AS measures
    FROM (
        SELECT snapshot_id, fetched_at, unnest(states) AS state,
               (generate_subscripts(states, 1) - 1)::INT AS state_index
        FROM $feed_bodies WHERE http_status = 200 AND readable
    )
)
