SELECT aircraft_id, callsign, country, lon, lat, altitude_m, speed_ms, observed_at FROM $decoded
