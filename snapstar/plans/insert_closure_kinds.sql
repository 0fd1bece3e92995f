WITH a AS ({accepted_roads}),
l AS (SELECT closure, directions, min(batch_id) AS first_batch_id FROM a GROUP BY ALL)
SELECT id, closure, directions FROM closure_kinds
UNION ALL
SELECT (SELECT max(id) FROM closure_kinds) + row_number() OVER (ORDER BY first_batch_id, closure, directions),
       closure, directions
FROM l WHERE NOT EXISTS (
  SELECT 1 FROM closure_kinds k WHERE k.closure = l.closure AND k.directions = l.directions
)
