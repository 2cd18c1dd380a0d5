-- The landed responses, with their states and whether those are absent or a list of lists.
SELECT *, coalesce(json_type(body) = 'OBJECT' AND (
           coalesce(json_type(body -> 'states'), 'NULL') = 'NULL'
           OR len([s FOR s IN states IF json_type(s) IS DISTINCT FROM 'ARRAY']) = 0
       ), false) AS readable
FROM (
    SELECT *, CASE WHEN json_type(body -> 'states') = 'ARRAY'
                   THEN (body -> 'states')::JSON[] END AS states
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM feed_snapshots)
)
