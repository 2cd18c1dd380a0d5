WITH bronze_observations AS $stream_messages_to_bronze
SELECT * EXCLUDE (age_s, is_live) FROM $live_map_positions
