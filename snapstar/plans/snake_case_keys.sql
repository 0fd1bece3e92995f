WITH k AS (
  SELECT DISTINCT snapshot_path, entity_pos, rn, unnest(list_distinct(list_filter([p.key FOR p IN additional_properties], lambda x: x IS NOT NULL))) AS key
  FROM (SELECT *, row_number() OVER () AS rn FROM (SELECT * FROM dock_polls UNION ALL SELECT * FROM connector_polls))
), c AS (
  SELECT key, count(*) AS n_elements,
         lower(regexp_replace(regexp_replace(key, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name
  FROM k GROUP BY key
)
SELECT key, column_name, count(*) OVER (PARTITION BY column_name) > 1 AS collides, n_elements FROM c
