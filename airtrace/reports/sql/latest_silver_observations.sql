SELECT (row_number() OVER (ORDER BY observed_at DESC NULLS LAST, aircraft_id NULLS LAST))::INT
           AS place, *
FROM $silver
QUALIFY place <= 10
