WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) * FROM (SELECT * FROM dock_polls UNION ALL SELECT * FROM connector_polls)
)
SELECT split_part(snapshot_path, '/', 1) AS feed,
       substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
       entity_pos, CAST(generate_subscripts(additional_properties, 1) - 1 AS INTEGER) AS prop_pos,
       id, common_name, lat, lon,
       unnest(additional_properties).key AS key, unnest(additional_properties).value AS value,
       unnest(additional_properties).modified AS modified
FROM e
