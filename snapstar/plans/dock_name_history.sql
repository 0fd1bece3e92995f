WITH a AS (SELECT bike_point_id, batch_id, common_name FROM ({accepted_docks})),
m AS (
  SELECT *, CASE WHEN lag(common_name) OVER w IS NOT DISTINCT FROM common_name AND lag(batch_id) OVER w IS NOT NULL
                 THEN 0 ELSE 1 END AS s
  FROM a WINDOW w AS (PARTITION BY bike_point_id ORDER BY batch_id)
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY bike_point_id ORDER BY batch_id) AS run FROM m
), g AS (
  SELECT bike_point_id, run, any_value(common_name) AS common_name, min(batch_id) AS first_batch_id,
         max(batch_id) AS last_batch_id FROM r GROUP BY ALL
)
SELECT bike_point_id AS source_id, common_name, first_batch_id, last_batch_id,
       last_batch_id = max(last_batch_id) OVER (PARTITION BY bike_point_id) AS is_current
FROM g
