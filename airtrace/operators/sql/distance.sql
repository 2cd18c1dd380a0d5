-- An expression: great-circle metres between (lat, lon) and (other_lat, other_lon).
2 * 6371000 * asin(sqrt(CASE WHEN other_lat IS NOT NULL THEN least(1,
    pow(sin(radians(lat - other_lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(other_lat)) * pow(sin(radians(lon - other_lon) / 2), 2)
) END))
