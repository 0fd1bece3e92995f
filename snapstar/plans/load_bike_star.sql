WITH a AS ({accepted_docks}),
d AS ({upsert_dock_dimension}),
f AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
)
SELECT d.id AS bike_point_id, f.updated_at, f.nb_standard_bikes, f.nb_e_bikes, f.nb_empty_docks, f.nb_docks
FROM f JOIN d ON d.source_id = f.bike_point_id
