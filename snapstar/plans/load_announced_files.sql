WITH fl AS (
  SELECT file_path, split_part(file_path, '/', 1) AS feed, substr(regexp_extract(file_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
         row_number() OVER (ORDER BY min(announced_at), file_path) AS load_order
  FROM feed_arrivals WHERE file_path IS NOT NULL GROUP BY file_path
), paths AS (
  SELECT snapshot_path FROM dock_polls UNION SELECT snapshot_path FROM connector_polls UNION SELECT snapshot_path FROM road_polls
), b AS (SELECT a.*, load_order FROM ({accepted_docks}) a JOIN fl ON fl.feed = 'bike_points' AND fl.batch_id = a.batch_id
), c AS (SELECT a.*, load_order FROM ({accepted_chargers}) a JOIN fl ON fl.feed = 'chargers' AND fl.batch_id = a.batch_id
), r AS (SELECT a.*, load_order FROM ({accepted_roads}) a JOIN fl ON fl.feed = 'roads' AND fl.batch_id = a.batch_id
), ok AS (
  SELECT load_order FROM b UNION SELECT load_order FROM c UNION SELECT load_order FROM r
), members AS (
  SELECT min(load_order) AS load_order FROM b WHERE bike_point_id NOT IN (SELECT source_id FROM dock_registry) GROUP BY bike_point_id
  UNION ALL SELECT min(load_order) FROM c GROUP BY parent_station
  UNION ALL SELECT min(load_order) FROM c GROUP BY connector_id
  UNION ALL SELECT min(load_order) FROM r GROUP BY disruption_id
  UNION ALL SELECT min(load_order) FROM r GROUP BY rtrim(disrupted_road_id)
  UNION ALL SELECT min(load_order) FROM r ANTI JOIN closure_kinds k ON k.closure = r.closure AND k.directions = r.directions GROUP BY r.closure, r.directions
), facts AS (
  SELECT min(load_order) AS load_order FROM b GROUP BY bike_point_id, updated_at
  UNION ALL SELECT min(load_order) FROM c GROUP BY parent_station, connector_id, updated_at
  UNION ALL SELECT min(load_order) FROM r GROUP BY closure, directions, disruption_id, rtrim(disrupted_road_id)
)
SELECT file_path, feed, fl.load_order,
       CASE WHEN feed NOT IN ('bike_points', 'chargers', 'roads') THEN 'unknown_feed'
            WHEN file_path NOT IN (SELECT snapshot_path FROM paths) THEN 'empty'
            WHEN fl.load_order IN (SELECT load_order FROM ok) THEN 'loaded'
            ELSE 'rejected' END AS outcome,
       (SELECT count(*) FROM members m WHERE m.load_order = fl.load_order) AS n_new_members,
       (SELECT count(*) FROM facts f WHERE f.load_order = fl.load_order) AS n_new_facts
FROM fl
