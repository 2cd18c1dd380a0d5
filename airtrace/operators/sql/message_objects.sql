-- The broker records, with a body where the value is a UTF-8 JSON object.
SELECT *, floor(epoch_us(broker_ts) / 1e6)::BIGINT AS broker_at,
       CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM topic_messages)
