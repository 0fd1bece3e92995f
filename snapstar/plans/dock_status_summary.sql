WITH a AS ({accepted_docks}),
f AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
), n AS (
  SELECT bike_point_id, arg_max(common_name, batch_id) AS common_name FROM a GROUP BY ALL
)
SELECT bike_point_id AS station_id, n.common_name, count(*) AS n_changes, max(updated_at) AS last_updated_at,
       arg_max(nb_standard_bikes + nb_e_bikes, updated_at) AS bikes_now
FROM f JOIN n USING (bike_point_id) GROUP BY bike_point_id, n.common_name
