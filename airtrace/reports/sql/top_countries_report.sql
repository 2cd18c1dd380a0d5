SELECT (row_number() OVER (ORDER BY observations DESC, country NULLS LAST))::INT AS place, *
FROM $country_traffic_report
QUALIFY place <= 5
