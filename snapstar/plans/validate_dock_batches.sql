WITH c AS ({clean_bike_points}),
k AS (
  SELECT batch_id, count(*) AS key_violations
  FROM (SELECT batch_id, bike_point_id FROM c GROUP BY ALL HAVING count(*) > 1) GROUP BY batch_id
), v AS (
  SELECT batch_id, count(*) AS n_rows,
         count(*) FILTER (WHERE bike_point_id IS NULL OR common_name IS NULL OR common_name = '' OR lat IS NULL
                          OR lon IS NULL OR nb_bikes IS NULL OR nb_docks IS NULL OR nb_e_bikes IS NULL
                          OR nb_empty_docks IS NULL OR nb_standard_bikes IS NULL OR updated_at IS NULL
                          OR batch_id IS NULL OR batch_id = '') AS null_violations,
         count(*) FILTER (WHERE length(rtrim(common_name)) > 100) AS length_violations
  FROM c GROUP BY batch_id
)
SELECT v.batch_id, n_rows, null_violations, coalesce(key_violations, 0) AS key_violations, length_violations,
       null_violations = 0 AND coalesce(key_violations, 0) = 0 AND length_violations = 0 AS accepted
FROM v LEFT JOIN k USING (batch_id)
