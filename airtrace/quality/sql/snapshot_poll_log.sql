SELECT snapshot_id, fetched_at,
       CASE WHEN http_status IS NULL THEN 'network_error'
            WHEN http_status = 401 THEN 'token_expired'
            WHEN http_status <> 200 THEN 'api_error'
            WHEN NOT readable THEN 'unreadable'
            WHEN len(states) > 0 THEN 'published'
            ELSE 'clear_sky' END AS outcome,
       CASE WHEN outcome = 'published' THEN len(states) ELSE 0 END AS state_count
FROM $feed_bodies
