WITH a AS ({accepted_docks}),
l AS (
  SELECT bike_point_id AS source_id, arg_max(common_name, batch_id) AS common_name,
         arg_max(lat::VARCHAR::DECIMAL(8,5), batch_id) AS lat, arg_max(lon::VARCHAR::DECIMAL(8,5), batch_id) AS lon,
         min(batch_id) AS first_batch_id
  FROM a GROUP BY 1
), n AS (
  SELECT l.*, (SELECT max(id) FROM dock_registry) + row_number() OVER (ORDER BY first_batch_id, source_id) AS id
  FROM l WHERE source_id NOT IN (SELECT source_id FROM dock_registry)
)
SELECT r.id, r.source_id, coalesce(l.common_name, r.common_name) AS common_name,
       coalesce(l.lat, r.lat) AS lat, coalesce(l.lon, r.lon) AS lon
FROM dock_registry r LEFT JOIN l USING (source_id)
UNION ALL
SELECT id, source_id, common_name, lat, lon FROM n
