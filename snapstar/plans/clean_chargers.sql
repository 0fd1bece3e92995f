WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) *,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM connector_polls WHERE id IS NOT NULL
), p AS (
  SELECT batch_id, entity_pos, id, common_name, lat, lon,
         unnest(additional_properties) AS pr, generate_subscripts(additional_properties, 1) AS prop_pos
  FROM e
), upd AS (
  SELECT batch_id, id, max(CAST(pr.modified AS TIMESTAMPTZ)) AS updated_at FROM p GROUP BY ALL
), ent AS (
  SELECT batch_id, id, common_name, lat, lon,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'ParentStation' AND pr.value IS NOT NULL) AS parent_station,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'Status' AND pr.value IS NOT NULL) AS status,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'ConnectorType' AND pr.value IS NOT NULL) AS connector_type,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'Power' AND pr.value IS NOT NULL) AS power
  FROM p WHERE common_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), bad AS (
  SELECT DISTINCT batch_id FROM ent
  WHERE trim(replace(power, 'kW', '')) <> '' AND NOT coalesce(regexp_full_match(trim(replace(power, 'kW', '')), '[+-]?[0-9]+') AND TRY_CAST(trim(replace(power, 'kW', '')) AS INTEGER) IS NOT NULL, false)
)
SELECT CASE WHEN strpos(ent.id, '-') > 0 THEN substr(ent.id, strpos(ent.id, '-') + 1) END AS connector_id,
       CASE WHEN strpos(common_name, ' Connector ') > 0
            THEN regexp_extract(common_name, '^(.*) Connector .*$', 1) ELSE common_name END AS station_name,
       lat, lon,
       nullif(connector_type, '') AS connector_type,
       nullif(parent_station, '') AS parent_station,
       CASE WHEN regexp_full_match(trim(replace(power, 'kW', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(power, 'kW', '')) AS INTEGER) END AS power_kw,
       nullif(status, '') AS status,
       upd.updated_at, ent.batch_id
FROM ent JOIN upd USING (batch_id, id)
WHERE ent.batch_id NOT IN (SELECT batch_id FROM bad)
