WITH bronze_observations AS $stream_messages_to_bronze
SELECT * FROM $silver
