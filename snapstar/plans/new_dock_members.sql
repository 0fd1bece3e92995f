WITH a AS ({accepted_docks}),
l AS (SELECT bike_point_id AS source_id, min(batch_id) AS first_batch_id FROM a GROUP BY 1)
SELECT source_id, first_batch_id,
       (SELECT max(id) FROM dock_registry) + row_number() OVER (ORDER BY first_batch_id, source_id) AS id
FROM l WHERE source_id NOT IN (SELECT source_id FROM dock_registry)
