WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) *,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM dock_polls
  WHERE id IS NOT NULL AND common_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), p AS (
  SELECT batch_id, entity_pos, id, common_name, lat, lon, unnest(additional_properties) AS pr,
         generate_subscripts(additional_properties, 1) AS prop_pos
  FROM e
)
SELECT batch_id, id, common_name, lat, lon,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'InstallDate' AND pr.value IS NOT NULL) AS install_date,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'Installed' AND pr.value IS NOT NULL) AS installed,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'Locked' AND pr.value IS NOT NULL) AS locked,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbBikes' AND pr.value IS NOT NULL) AS nb_bikes,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbDocks' AND pr.value IS NOT NULL) AS nb_docks,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbEBikes' AND pr.value IS NOT NULL) AS nb_e_bikes,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbEmptyDocks' AND pr.value IS NOT NULL) AS nb_empty_docks,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbStandardBikes' AND pr.value IS NOT NULL) AS nb_standard_bikes,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'RemovalDate' AND pr.value IS NOT NULL) AS removal_date,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'Temporary' AND pr.value IS NOT NULL) AS temporary,
  arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'TerminalName' AND pr.value IS NOT NULL) AS terminal_name
FROM p GROUP BY ALL
