WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) * FROM (
    SELECT * FROM dock_polls UNION ALL SELECT * FROM connector_polls
  )
), t AS (
  SELECT split_part(snapshot_path, '/', 1) AS feed,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
         (id IS NULL OR common_name IS NULL OR lat IS NULL OR lon IS NULL) AS no_key,
         coalesce(len(additional_properties), 0) = 0 AS empty, id, common_name, lat, lon
  FROM e
)
SELECT feed, batch_id, count(*) AS n_elements,
       count(*) FILTER (WHERE no_key) AS no_key,
       count(*) FILTER (WHERE NOT no_key AND empty) AS no_properties,
       count(DISTINCT (id, common_name, lat, lon)) FILTER (WHERE NOT no_key AND NOT empty) AS n_entities_kept
FROM t GROUP BY ALL
