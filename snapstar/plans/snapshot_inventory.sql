WITH rows AS (
  SELECT snapshot_path, entity_pos, id AS entity FROM dock_polls
  UNION ALL SELECT snapshot_path, entity_pos, id FROM connector_polls
  UNION ALL SELECT snapshot_path, entity_pos, coalesce(distrupted_street_id, disrupted_street_id) FROM road_polls
), per_pos AS (
  SELECT snapshot_path, entity_pos, count(*) AS copies, any_value(entity) AS entity FROM rows GROUP BY ALL
)
SELECT snapshot_path, split_part(snapshot_path, '/', 1) AS feed,
       substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
       count(*) AS n_elements, max(copies) AS times_landed, count(DISTINCT entity) AS n_entities
FROM per_pos GROUP BY snapshot_path
