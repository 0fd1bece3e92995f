WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) *,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM dock_polls WHERE id IS NOT NULL
), p AS (
  SELECT batch_id, entity_pos, id, common_name, lat, lon,
         unnest(additional_properties) AS pr, generate_subscripts(additional_properties, 1) AS prop_pos
  FROM e
), upd AS (
  SELECT batch_id, id, max(CAST(pr.modified AS TIMESTAMPTZ)) AS updated_at FROM p GROUP BY ALL
), ent AS (
  SELECT batch_id, id, common_name, lat, lon,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbBikes' AND pr.value IS NOT NULL) AS nb_bikes,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbDocks' AND pr.value IS NOT NULL) AS nb_docks,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbEBikes' AND pr.value IS NOT NULL) AS nb_e_bikes,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbEmptyDocks' AND pr.value IS NOT NULL) AS nb_empty_docks,
         arg_min(pr.value, entity_pos::BIGINT * 1000000 + prop_pos) FILTER (WHERE pr.key = 'NbStandardBikes' AND pr.value IS NOT NULL) AS nb_standard_bikes
  FROM p WHERE common_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), bad AS (
  SELECT DISTINCT batch_id FROM ent, (SELECT unnest([1, 2, 3, 4, 5]) AS k)
  WHERE (CASE k WHEN 1 THEN nb_bikes WHEN 2 THEN nb_docks WHEN 3 THEN nb_e_bikes WHEN 4 THEN nb_empty_docks
                ELSE nb_standard_bikes END) <> ''
    AND NOT coalesce(regexp_full_match(trim(CASE k WHEN 1 THEN nb_bikes WHEN 2 THEN nb_docks WHEN 3 THEN nb_e_bikes
                 WHEN 4 THEN nb_empty_docks ELSE nb_standard_bikes END), '[+-]?[0-9]+') AND TRY_CAST(trim(CASE k WHEN 1 THEN nb_bikes WHEN 2 THEN nb_docks WHEN 3 THEN nb_e_bikes
                 WHEN 4 THEN nb_empty_docks ELSE nb_standard_bikes END) AS INTEGER) IS NOT NULL, false)
)
SELECT TRY_CAST(replace(ent.id, 'BikePoints_', '') AS INTEGER) AS bike_point_id, common_name, lat, lon,
       CASE WHEN regexp_full_match(trim(nb_bikes), '[+-]?[0-9]+') THEN TRY_CAST(trim(nb_bikes) AS INTEGER) END AS nb_bikes,
       CASE WHEN regexp_full_match(trim(nb_docks), '[+-]?[0-9]+') THEN TRY_CAST(trim(nb_docks) AS INTEGER) END AS nb_docks,
       CASE WHEN regexp_full_match(trim(nb_e_bikes), '[+-]?[0-9]+') THEN TRY_CAST(trim(nb_e_bikes) AS INTEGER) END AS nb_e_bikes,
       CASE WHEN regexp_full_match(trim(nb_empty_docks), '[+-]?[0-9]+') THEN TRY_CAST(trim(nb_empty_docks) AS INTEGER) END AS nb_empty_docks,
       CASE WHEN regexp_full_match(trim(nb_standard_bikes), '[+-]?[0-9]+') THEN TRY_CAST(trim(nb_standard_bikes) AS INTEGER) END AS nb_standard_bikes,
       upd.updated_at, ent.batch_id
FROM ent JOIN upd USING (batch_id, id)
WHERE ent.batch_id NOT IN (SELECT batch_id FROM bad)
