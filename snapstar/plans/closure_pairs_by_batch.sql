WITH e AS (
  SELECT DISTINCT snapshot_path, entity_pos, closure, directions,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM road_polls
)
SELECT batch_id, closure, directions, count(*) AS n_records FROM e GROUP BY ALL
