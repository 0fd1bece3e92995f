WITH p AS (SELECT DISTINCT rtrim(disrupted_road_id) AS disrupted_road_id, batch_id, closure FROM ({accepted_roads})),
m AS (
  SELECT *, lag(closure) OVER w AS previous_closure, row_number() OVER w AS n
  FROM p WINDOW w AS (PARTITION BY disrupted_road_id ORDER BY batch_id)
)
SELECT disrupted_road_id, batch_id, previous_closure, closure FROM m
WHERE n > 1 AND previous_closure IS DISTINCT FROM closure
