WITH e AS (
  SELECT DISTINCT ON (snapshot_path, entity_pos) *,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM road_polls
), bad AS (
  SELECT DISTINCT batch_id FROM e
  WHERE replace(disruption_id, 'TIMS-', '') <> '' AND NOT coalesce(regexp_full_match(trim(replace(disruption_id, 'TIMS-', '')), '[+-]?[0-9]+') AND TRY_CAST(trim(replace(disruption_id, 'TIMS-', '')) AS INTEGER) IS NOT NULL, false)
)
SELECT street_name, closure, directions, coalesce(distrupted_street_id, disrupted_street_id) AS disrupted_road_id,
       CASE WHEN regexp_full_match(trim(replace(disruption_id, 'TIMS-', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(disruption_id, 'TIMS-', '')) AS INTEGER) END AS disruption_id,
       start_lat, start_lon, end_lat, end_lon, severity, category, sub_category,
       CAST(start_date_time AS TIMESTAMPTZ) AS start_date_time, CAST(end_date_time AS TIMESTAMPTZ) AS end_date_time,
       batch_id
FROM e WHERE batch_id NOT IN (SELECT batch_id FROM bad)
