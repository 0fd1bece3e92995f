WITH e AS (SELECT DISTINCT ON (snapshot_path, entity_pos) * FROM dock_polls)
SELECT snapshot_path, CAST(row_number() OVER (PARTITION BY snapshot_path ORDER BY entity_pos) - 1 AS INTEGER) AS position,
       id, common_name, lat, lon, CAST(len(additional_properties) AS INTEGER) AS n_properties
FROM e
