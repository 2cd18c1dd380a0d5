SELECT aircraft_id, callsign, started_at, ended_at, sightings, max_altitude_m FROM $flight_legs
