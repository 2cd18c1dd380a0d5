WITH tracks AS $gold
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT aircraft_id) AS aircraft,
       count(*) AS observations, max(observed_at) AS newest_at
FROM bronze_observations
UNION ALL
SELECT 'silver', count(*), count(DISTINCT aircraft_id), count(*), max(observed_at) FROM $silver
UNION ALL
SELECT unnest(['gold', 'serving']), count(*), count(DISTINCT aircraft_id),
       coalesce(sum(sightings), 0)::BIGINT, max(last_seen_at)
FROM tracks
