WITH a AS ({accepted_docks}),
b AS (SELECT max(batch_id) AS batch_id FROM a),
t AS (SELECT batch_id, strptime('20' || batch_id || '+00', '%Y%m%dT%H%M%S%z') AS at FROM b)
SELECT a.bike_point_id AS source_id, a.updated_at,
       (epoch_us(t.at) - epoch_us(a.updated_at)) / 3600000000.0 AS idle_hours, a.nb_bikes
FROM a JOIN t USING (batch_id)
WHERE a.updated_at < t.at - INTERVAL 24 HOUR
