WITH bronze_observations AS $stream_snapshots_to_bronze
SELECT * FROM $gold
