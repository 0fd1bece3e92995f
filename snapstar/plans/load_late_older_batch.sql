WITH a AS ({accepted_docks}),
h AS (SELECT batch_id, ntile(2) OVER (ORDER BY batch_id) AS half FROM (SELECT DISTINCT batch_id FROM a)),
ah AS (SELECT a.*, h.half FROM a JOIN h USING (batch_id)),
l1 AS (
  SELECT bike_point_id AS source_id, arg_max(common_name, batch_id) AS common_name,
         arg_max(lat::VARCHAR::DECIMAL(8,5), batch_id) AS lat, arg_max(lon::VARCHAR::DECIMAL(8,5), batch_id) AS lon,
         min(batch_id) AS first_batch_id
  FROM ah WHERE half = 2 GROUP BY 1
), d1 AS (
  SELECT r.id, r.source_id, coalesce(l1.common_name, r.common_name) AS common_name,
         coalesce(l1.lat, r.lat) AS lat, coalesce(l1.lon, r.lon) AS lon
  FROM dock_registry r LEFT JOIN l1 USING (source_id)
  UNION ALL
  SELECT (SELECT max(id) FROM dock_registry) + row_number() OVER (ORDER BY first_batch_id, source_id),
         source_id, common_name, lat, lon
  FROM l1 WHERE source_id NOT IN (SELECT source_id FROM dock_registry)
), l2 AS (
  SELECT bike_point_id AS source_id, arg_max(common_name, batch_id) AS common_name,
         arg_max(lat::VARCHAR::DECIMAL(8,5), batch_id) AS lat, arg_max(lon::VARCHAR::DECIMAL(8,5), batch_id) AS lon,
         min(batch_id) AS first_batch_id
  FROM ah WHERE half = 1 GROUP BY 1
)
SELECT d1.id, d1.source_id, coalesce(l2.common_name, d1.common_name) AS common_name,
       coalesce(l2.lat, d1.lat) AS lat, coalesce(l2.lon, d1.lon) AS lon
FROM d1 LEFT JOIN l2 USING (source_id)
UNION ALL
SELECT (SELECT max(id) FROM d1) + row_number() OVER (ORDER BY first_batch_id, source_id), source_id, common_name, lat, lon
FROM l2 WHERE source_id NOT IN (SELECT source_id FROM d1)
