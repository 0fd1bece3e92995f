WITH a AS ({accepted_roads}), f AS ({segment_closures}),
b AS (SELECT DISTINCT closure, directions, disruption_id, rtrim(disrupted_road_id) AS disrupted_road_id FROM a WHERE batch_id = (SELECT max(batch_id) FROM a)),
t AS (SELECT strptime('20' || max(batch_id) || '+00', '%Y%m%dT%H%M%S%z') AS polled FROM a)
SELECT f.closure, f.directions, f.disruption_id, f.disrupted_road_id, f.end_date_time, f.last_batch_id,
       CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.disruption_id = f.disruption_id AND b.disrupted_road_id = f.disrupted_road_id) THEN 'closure_changed'
            WHEN EXISTS (SELECT 1 FROM b WHERE b.disruption_id = f.disruption_id) THEN 'segment_gone' ELSE 'disruption_gone' END AS reason
FROM f, t WHERE f.start_date_time < polled + INTERVAL 24 HOUR AND f.end_date_time >= polled
AND NOT EXISTS (SELECT 1 FROM b WHERE b.closure = f.closure AND b.directions = f.directions AND b.disruption_id = f.disruption_id AND b.disrupted_road_id = f.disrupted_road_id)
