-- A condition: the box holds (lat, lon).
lat BETWEEN lat_min AND lat_max
AND CASE WHEN lon_min > lon_max THEN lon >= lon_min OR lon <= lon_max
         ELSE lon BETWEEN lon_min AND lon_max END
