WITH bronze_observations AS $stream_messages_to_bronze
SELECT region_id, region_name, aircraft_id,
       DATE '1970-01-01' + (observed_at // 86400)::INT AS utc_date,
       min(observed_at) AS first_at, max(observed_at) AS last_at
FROM $drawable JOIN region_boxes ON $box_holds_point
GROUP BY ALL
