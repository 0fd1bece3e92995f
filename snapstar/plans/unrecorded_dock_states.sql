WITH a AS ({accepted_docks}), f AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
)
SELECT a.bike_point_id AS source_id, a.batch_id, a.updated_at, f.batch_id AS recorded_batch_id,
       a.nb_standard_bikes + a.nb_e_bikes AS reported_bikes, f.nb_standard_bikes + f.nb_e_bikes AS recorded_bikes,
       a.nb_empty_docks AS reported_empty_docks, f.nb_empty_docks AS recorded_empty_docks
FROM a JOIN f ON f.bike_point_id = a.bike_point_id AND f.updated_at = a.updated_at
WHERE (a.nb_standard_bikes, a.nb_e_bikes, a.nb_empty_docks, a.nb_docks) IS DISTINCT FROM (f.nb_standard_bikes, f.nb_e_bikes, f.nb_empty_docks, f.nb_docks)
